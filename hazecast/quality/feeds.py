"""Data-quality checks for the flattened air and weather readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import AIR, DAILY_FEATURES, POLLUTANTS, WEATHER, WEATHER_FACTORS
from hazecast.functions.names import normalize_name
from hazecast.functions.numbers import finite_or_null, has_multiple_values
from hazecast.functions.times import utc_date
from hazecast.operators.filters import filter_valid_city
from hazecast.operators.flatten import normalize_times_utc
from hazecast.operators.pairs import CITY_DAY, aggregate_feeds


def reading_times(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each reading's raw time string, UTC timestamp and offset in days from its run date."""
    raw_times = air.select(F.lit(AIR.name), "air_id", "ds", "air_time").union(
        weather.select(F.lit(WEATHER.name), "weather_id", "ds", "weather_time")
    )
    parsed = normalize_times_utc(
        raw_times.toDF("feed", "reading_id", "ds", "time_text").distinct(),
        time_utc="time_text",
    )
    return parsed.withColumn("days_from_run", F.date_diff(utc_date("time_utc"), "ds"))


def profile_measures(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Profile each measure per run date: null, non-finite and negative counts, plus summary statistics."""
    return _profile_feed(air, POLLUTANTS).union(
        _profile_feed(weather, {name: name for name in WEATHER_FACTORS})
    )


def _profile_feed(readings: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    def build_profile(name: str, column: str) -> Column:
        value = finite_or_null(column)
        return F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            (F.count(column) - F.count(value)).alias("non_finite_count"),
            F.count_if(value < 0).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
        )

    profiles = F.array(
        *(build_profile(name, column) for name, column in measures.items())
    )
    return (
        readings.groupBy("ds")
        .agg(profiles.alias("profiles"))
        .select("ds", F.inline("profiles"))
    )


def find_unmatched_cities(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Find cities present in only one feed on a run date, flagging those the other feed spells differently."""
    cities = aggregate_feeds(
        filter_valid_city(air), filter_valid_city(weather), CITY_DAY
    )
    spelling_window = Window.partitionBy("ds", "spelling")
    has_air = F.col("air_rows") > 0
    has_weather = F.col("weather_rows") > 0
    return (
        cities.withColumn("spelling", normalize_name("city_name"))
        .withColumn(
            "spelling_match",
            F.max(has_air).over(spelling_window)
            & F.max(has_weather).over(spelling_window),
        )
        .where(has_air != has_weather)
        .select(
            *CITY_DAY,
            F.when(has_air, WEATHER.name).otherwise(AIR.name).alias("missing_feed"),
            (F.col("air_rows") + F.col("weather_rows")).alias("lost_rows"),
            "spelling_match",
        )
    )


def find_stuck_measures(
    air: DataFrame, weather: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` reporting days in which a city's measure stayed constant.

    Days without a finite value don't break a streak. Rain is excluded because it is often 0 for weeks.
    """
    measures = {**POLLUTANTS, **{name: name for name in DAILY_FEATURES}}

    def summarize_day(name: str, column: str) -> Column:
        value = finite_or_null(column)
        return F.struct(
            F.lit(name).alias("measure"),
            F.min(value).alias("level"),
            has_multiple_values(value).alias("varies"),
        )

    summaries = F.array(
        *(summarize_day(name, column) for name, column in measures.items())
    ).alias("summaries")
    daily_summaries = aggregate_feeds(
        filter_valid_city(air), filter_valid_city(weather), CITY_DAY, summaries
    )
    measure_window = Window.partitionBy("city_name", "measure").orderBy("ds")
    has_changed = ~F.lag("level").over(measure_window).eqNullSafe(F.col("level"))
    return (
        daily_summaries.select(*CITY_DAY, F.inline("summaries"))
        .dropna(subset="level")
        .withColumn("level", F.when(~F.col("varies"), F.col("level")))
        .withColumn("changed", has_changed)
        .withColumn("stretch", F.count_if("changed").over(measure_window))
        .dropna(subset="level")
        .groupBy("city_name", "measure", "stretch")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").cast("int").alias("stuck_days"),
            F.min("level").alias("level"),
        )
        .where(F.col("stuck_days") >= min_days)
        .drop("stretch")
    )
