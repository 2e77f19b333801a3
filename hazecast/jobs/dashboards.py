"""Publish dashboard tables from the lake's combined layer."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from hazecast.analytics import accuracy, correlation, maps
from hazecast.catalog import PREDICTIONS, Dataset
from hazecast.session import run_concurrently
from hazecast.sources.lake import DailyTable, Lake

log = logging.getLogger(__name__)

DASHBOARDS = {
    "pollution_map": maps.city_map,
    "map_overview": maps.map_by_scope,
    "correlations": correlation.city_correlations,
    "correlation_overview": correlation.correlations_by_scope,
    "accuracy": accuracy.accuracy_by_scope,
    "calibration": accuracy.calibration,
}
# Tables aggregated at three levels: overall, per run date and per city.
OVERVIEW = ("map_overview", "correlation_overview", "accuracy")


def refresh_dashboards(
    lake: Lake, days: Sequence[date], names: Sequence[str] = tuple(DASHBOARDS)
) -> dict[str, DailyTable]:
    """Aggregate predictions for `days`, write each summary to the `max(days)` partition and return the tables."""
    predictions = lake.table(PREDICTIONS).read(days)
    # The summaries use `row_id` only as a tiebreaker; a content hash keeps it deterministic across runs.
    predictions = predictions.withColumn("row_id", F.xxhash64(*predictions.columns))

    def publish(name: str) -> DailyTable:
        summary = DASHBOARDS[name](predictions).withColumn(
            "ds", F.lit(max(days, default=None)).cast("date")
        )
        table = lake.table(Dataset("serving", "dashboards", name, summary.schema))
        log.info(
            "Stored %d rows in %s.",
            table.replace(summary, sorted(days)[-1:]),
            table.path,
        )
        return table

    return dict(zip(names, run_concurrently(lake.spark, publish, names)))
