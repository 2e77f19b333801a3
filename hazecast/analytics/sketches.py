"""Approximate dashboard metrics over long date ranges, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.analytics.trends import POLLUTION_THRESHOLD
from hazecast.catalog import POLLUTANTS, Dataset
from hazecast.functions.numbers import finite_or_null, is_finite
from hazecast.operators.filters import filter_valid_city
from hazecast.operators.versions import deduplicate_by_id

CITY_SKETCHES = Dataset(
    "combined",
    "analytics",
    "city_sketches",
    schemas.record(
        schemas.RUN_DATE,
        row_count=schemas.BIGINT,
        cities=schemas.BINARY,
        polluted_cities=schemas.BINARY,
    ),
)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# A sketch retains 2^14 hashes (128 kB). Counts are exact up to that many cities, with 0.8% standard error beyond.
SKETCH_BITS = 14


def pollution_percentiles(
    air: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each pollutant from deduplicated readings, per run date and overall (period `all`)."""
    readings_df = deduplicate_by_id(
        air.select("air_id", "ds", *POLLUTANTS.values()), "air_id"
    )
    pollutant_cols = [F.col(column).alias(name) for name, column in POLLUTANTS.items()]
    unpivoted_df = readings_df.unpivot(
        "ds", pollutant_cols, "pollutant", "level"
    ).where(is_finite("level"))
    estimates = F.percentile_approx(
        "level", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    period_stats_df = unpivoted_df.groupingSets(
        [["pollutant", "ds"], ["pollutant"]], "pollutant", "ds"
    ).agg(F.count("*").alias("readings"), estimates.alias("estimates"))
    return period_stats_df.select(
        "pollutant",
        F.coalesce(F.col("ds").cast("string"), F.lit("all")).alias("period"),
        "readings",
        *(
            F.col("estimates")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def daily_city_sketches(air: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of reporting and polluted cities per run date.

    A theta sketch depends only on the set of names, so duplicates and row order do not affect the estimate.
    """
    city_hash = F.xxhash64("city_name")
    polluted_city_hash = F.when(
        finite_or_null("value") > POLLUTION_THRESHOLD, city_hash
    )
    return (
        filter_valid_city(air)
        .groupBy("ds")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(city_hash, SKETCH_BITS).alias("cities"),
            F.theta_sketch_agg(polluted_city_hash, SKETCH_BITS).alias(
                "polluted_cities"
            ),
        )
    )


def count_cities(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct city counts per day, per week (starting Monday) and overall, without rescanning readings."""
    period_starts = {
        "day": F.col("ds"),
        "week": F.date_sub("ds", F.weekday("ds")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(scope).alias("scope"), start.alias("start"))
        for scope, start in period_starts.items()
    ]
    count_exprs = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in ("cities", "polluted_cities")
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("scope", "start")
        .agg(
            F.coalesce("start", F.min("ds")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *count_exprs,
        )
        .drop("start")
    )
