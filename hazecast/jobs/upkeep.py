"""Maintenance jobs that keep history tables consistent across reruns and late-arriving or revised readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.catalog import Dataset
from hazecast.functions.documents import city_day_id
from hazecast.functions.times import utc_date
from hazecast.operators.filters import filter_valid_city, filter_valid_time
from hazecast.operators.versions import deduplicate_scored_rows, keep_latest
from hazecast.schemas import BIGINT, DATE, STRING, TIMESTAMP, record
from hazecast.sources.lake import Lake
from hazecast.sources.merged import MergedTable

_RUN_KEY = ["ds", "written_at"]
_DELIVERED_AIR = record(schemas.FORMATTED_AIR, air_id=BIGINT, fetched_at=TIMESTAMP)

PUBLISHED_RUNS = Dataset(
    "combined", "analytics", "published_runs", schemas.SCORED_ARCHIVE
)
COMPACTED = Dataset(
    "combined", "analytics", "compacted", record(schemas.SCORED_ARCHIVE, copies=BIGINT)
)
CITY_DOCUMENTS = Dataset(
    "serving", "search", "city_documents", record(schemas.SCORED_ARCHIVE, doc_id=STRING)
)
AIR_HISTORY = Dataset(
    "formatted", "environment", "air_history", record(_DELIVERED_AIR, reading_date=DATE)
)
UNIDENTIFIED_AIR = Dataset(
    "quarantine", "environment", "air_readings", record(_DELIVERED_AIR, air_time=STRING)
)


def _select_run_per_day(scored_df: DataFrame, written_at_agg: Column) -> DataFrame:
    """Select one run key per day using `written_at_agg`. The result is small enough to broadcast."""
    return F.broadcast(scored_df.groupBy("ds").agg(written_at_agg.alias("written_at")))


def split_first_runs(scored_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those from each day's first run and those from its reruns."""
    first_runs_df = _select_run_per_day(scored_df, F.min("written_at"))
    return scored_df.join(first_runs_df, _RUN_KEY, "left_semi"), scored_df.join(
        first_runs_df, _RUN_KEY, "left_anti"
    )


def publish_runs(
    lake: Lake, scored_df: DataFrame, run_dates: Sequence[date] | None = None
) -> int:
    """Overwrite each date partition with its latest run. Dates in `run_dates` that have no rows are cleared."""
    latest_df = scored_df.join(
        _select_run_per_day(scored_df, F.max("written_at")), _RUN_KEY, "left_semi"
    )
    return lake.table(PUBLISHED_RUNS).replace(latest_df, run_dates)


def compact(lake: Lake, scored_df: DataFrame) -> int:
    """Remove duplicates caused by retries and write the result to the compacted table."""
    return lake.table(COMPACTED).replace(deduplicate_scored_rows(scored_df))


def city_documents(lake: Lake) -> MergedTable:
    return MergedTable.of(lake, CITY_DOCUMENTS, "ds")


def upsert_documents(lake: Lake, scored_df: DataFrame) -> None:
    """Upsert the latest scored row per city and run date under a stable id. Documents are never deleted."""
    city_documents(lake).merge(
        scored_df.withColumn("doc_id", city_day_id()),
        lambda df: keep_latest(df, ["doc_id"], ["written_at", "row_id"]),
    )


def air_history(lake: Lake) -> MergedTable:
    return MergedTable.of(lake, AIR_HISTORY, "reading_date")


def merge_readings(lake: Lake, air_df: DataFrame, run_dates: Sequence[date]) -> None:
    """Upsert the air readings fetched on `run_dates` into the history table, which is partitioned by reading date.

    The most recently fetched version of a reading replaces the entire row. Rows without a city or a
    parseable timestamp are quarantined.
    """
    batch_df = air_df.where(F.col("ds").isin(list(run_dates)))
    reading_key = ["city_name", "latitude", "longitude", "timestamp_utc"]
    air_history(lake).merge(
        filter_valid_time(filter_valid_city(batch_df), "timestamp_utc").withColumn(
            "reading_date", utc_date("timestamp_utc")
        ),
        lambda df: keep_latest(df, reading_key, ["fetched_at", "air_id"]),
    )
    is_unidentified = F.col("city_name").isNull() | F.col("timestamp_utc").isNull()
    lake.table(UNIDENTIFIED_AIR).replace(batch_df.where(is_unidentified), run_dates)
