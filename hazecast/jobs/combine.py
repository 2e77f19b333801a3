"""Join the formatted feeds and write observed and predicted pollution to the combined layer."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import AIR, LIVE_FORMATTED_AIR, PREDICTIONS, WEATHER
from hazecast.models.prediction import FOREST, Algorithm, predict_daily
from hazecast.sources.lake import Lake

log = logging.getLogger(__name__)

# Process long backfills in batches to limit the number of models held at once.
DAYS_PER_BATCH = 64


def combine_readings(
    lake: Lake,
    air: DataFrame,
    weather: DataFrame,
    days: Sequence[date],
    algorithm: Algorithm = FOREST,
) -> int:
    """Join and score flattened readings, overwrite the combined partitions for `days` and return the row count."""
    air = air.select(*AIR.formatted.schema.names)
    weather = weather.select(*WEATHER.formatted.schema.names)
    count = 0
    for start in range(0, len(days), DAYS_PER_BATCH):
        batch = days[start : start + DAYS_PER_BATCH]
        cond = F.col("ds").isin(list(batch))
        count += lake.table(PREDICTIONS).replace(
            predict_daily(air.where(cond), weather.where(cond), algorithm), batch
        )
    log.info("Stored %d scored rows.", count)
    return count


def combine_days(
    lake: Lake, days: Sequence[date], algorithm: Algorithm = FOREST
) -> int:
    """Rebuild the combined partitions for `days` from the formatted layer and return the row count.

    Falls back to the formatting stream's output for days with no batch-formatted air data.
    """
    air, weather = (lake.table(feed.formatted).read(days) for feed in (AIR, WEATHER))
    if lake.has(LIVE_FORMATTED_AIR):
        streamed_air = lake.streamed(LIVE_FORMATTED_AIR).where(
            ~F.col("ds").isin(lake.table(AIR.formatted).days())
        )
        air = air.union(streamed_air.select(*air.columns))
    return combine_readings(lake, air, weather, days, algorithm)
