"""Join deduplicated air and weather readings on event time, regardless of run date."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import DAILY_FEATURES, WEATHER_FACTORS
from hazecast.functions.geo import grid_cell, is_valid_position
from hazecast.functions.numbers import finite_or_null
from hazecast.functions.times import HOUR, floor_time, to_micros, utc_date
from hazecast.operators.filters import filter_valid_city, filter_valid_time
from hazecast.operators.pairs import aggregate_feeds
from hazecast.operators.skew import find_hot_keys
from hazecast.operators.versions import deduplicate_by_id, keep_latest

# Bucket width for the nearest-time join, in multiples of the tolerance. A quarter of the weather rows are replicated.
_TOLERANCES_PER_BUCKET = 8


def _finite_means(*measures: str) -> list[Column]:
    return [F.avg(finite_or_null(name)).alias(f"mean_{name}") for name in measures]


def _filter_valid_city_and_time(
    air: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return filter_valid_time(
        filter_valid_city(air), "timestamp_utc"
    ), filter_valid_time(filter_valid_city(weather), "weather_utc")


def join_on_city_and_time(
    air: DataFrame, weather: DataFrame, grain: timedelta = HOUR
) -> DataFrame:
    """Join each air reading to the latest weather reading for the same city and UTC `period`."""
    keys = ["city_name", "period"]
    air, weather = _filter_valid_city_and_time(air, weather)
    air = air.select(
        "air_id",
        "city_name",
        floor_time("timestamp_utc", grain).alias("period"),
        "value",
        "pm10",
    )
    weather = weather.withColumn("period", floor_time("weather_utc", grain)).select(
        *keys, "weather_id", "weather_utc", *WEATHER_FACTORS
    )
    latest_weather = keep_latest(weather, keys, ["weather_utc", "weather_id"])
    return find_hot_keys(keys, air).join(
        deduplicate_by_id(air, "air_id"), latest_weather
    )


def join_on_city_and_date(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Return mean pollution and weather measures for each city and UTC date present in both feeds."""
    keys = ["city_name", "reading_date"]
    air, weather = _filter_valid_city_and_time(air, weather)
    air = air.withColumn("reading_date", utc_date("timestamp_utc")).select(
        "air_id", *keys, "value", "pm10"
    )
    weather = weather.withColumn("reading_date", utc_date("weather_utc"))
    daily_stats = aggregate_feeds(
        deduplicate_by_id(air, "air_id"),
        deduplicate_by_id(
            weather.select("weather_id", *keys, *WEATHER_FACTORS), "weather_id"
        ),
        keys,
        *_finite_means("value", "pm10", *WEATHER_FACTORS),
    )
    matched = daily_stats.where((F.col("air_rows") > 0) & (F.col("weather_rows") > 0))
    return matched.withColumnsRenamed(
        {"air_rows": "air_readings", "weather_rows": "weather_readings"}
    )


def join_on_coordinates_and_time(
    air: DataFrame,
    weather: DataFrame,
    cell_degrees: float = 0.5,
    grain: timedelta = HOUR,
) -> DataFrame:
    """Join each air reading to the mean weather for the same grid cell and UTC `period`, ignoring city names."""
    keys = ["lat_cell", "lon_cell", "period"]

    def add_join_keys(readings: DataFrame, time_column: str) -> DataFrame:
        valid_readings = filter_valid_time(
            readings.where(is_valid_position()), time_column
        )
        return valid_readings.withColumns(
            {**grid_cell(cell_degrees), "period": floor_time(time_column, grain)}
        )

    air = add_join_keys(air, "timestamp_utc").select(
        "air_id", "city_name", *keys, "value"
    )
    weather = add_join_keys(weather, "weather_utc").select(
        "weather_id", *keys, *WEATHER_FACTORS
    )
    weather_by_cell = (
        deduplicate_by_id(weather, "weather_id")
        .groupBy(*keys)
        .agg(F.count("*").alias("weather_readings"), *_finite_means(*WEATHER_FACTORS))
    )
    return find_hot_keys(keys, air).join(
        deduplicate_by_id(air, "air_id"), weather_by_cell
    )


def join_on_nearest_time(
    air: DataFrame, weather: DataFrame, tolerance: timedelta = 3 * HOUR
) -> DataFrame:
    """Left as-of join each timestamped air reading to its city's nearest weather reading within `tolerance`.

    Ties go to the earlier time, then the highest id. The feeds are unioned and sorted per city and time
    bucket, so each air reading is compared only with the previous and next weather readings. Weather
    near a bucket boundary is replicated into the adjacent bucket, and skewed buckets are salted.
    """
    tolerance_us = to_micros(tolerance)
    bucket_width_us = max(tolerance_us, 1) * _TOLERANCES_PER_BUCKET

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(bucket_width_us))

    time_us = F.col("at")
    air, weather = _filter_valid_city_and_time(air, weather)
    air = air.select(
        "air_id", "city_name", F.unix_micros("timestamp_utc").alias("at"), "value"
    )
    air = air.withColumn("stretch", floor_to_bucket(time_us))
    weather_struct = F.struct("weather_id", "weather_utc", *DAILY_FEATURES)
    weather = (
        weather.select(
            "city_name",
            F.unix_micros("weather_utc").alias("at"),
            weather_struct.alias("weather"),
        )
        .transform(keep_latest, ["city_name", "at"], ["weather.weather_id"])
        .withColumn(
            "stretch",
            F.explode(
                F.array_distinct(
                    F.array(
                        floor_to_bucket(time_us - tolerance_us),
                        floor_to_bucket(time_us + tolerance_us),
                    )
                )
            ),
        )
    )
    air, weather, keys = find_hot_keys(["city_name", "stretch"], air).salt(
        deduplicate_by_id(air, "air_id"), weather
    )

    window = Window.partitionBy(*keys).orderBy(
        time_us, F.col("air_id").asc_nulls_first()
    )
    neighbours = {
        "before": F.last("weather", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "after": F.expr("lead(weather) IGNORE NULLS").over(window),
    }
    timeline = air.unionByName(weather, allowMissingColumns=True).withColumns(
        neighbours
    )
    gap_before = time_us - F.unix_micros("before.weather_utc")
    gap_after = F.unix_micros("after.weather_utc") - time_us
    min_gap = F.least(gap_before, gap_after, F.lit(tolerance_us))
    match = F.when(gap_before == min_gap, F.col("before")).when(
        gap_after == min_gap, F.col("after")
    )
    return (
        timeline.where(F.col("air_id").isNotNull())
        .withColumns({"timestamp_utc": F.timestamp_micros(time_us), "match": match})
        .select("air_id", "city_name", "timestamp_utc", "value", "match.*")
    )
