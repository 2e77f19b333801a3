"""Pollution trends. Windows run over one row per city and day, so high-volume cities do not cause skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.numbers import finite_or_null
from hazecast.operators.filters import filter_complete_cases, filter_valid_city
from hazecast.operators.pairs import CITY_DAY, aggregate_feeds
from hazecast.operators.ranking import add_row_number
from hazecast.operators.skew import lookup_join
from hazecast.operators.versions import deduplicate_by_id

# The daily PM2.5 concentration, in µg/m³, above which a city counts as polluted.
POLLUTION_THRESHOLD = 35.0


def daily_means(air: DataFrame) -> DataFrame:
    """Compute the count and mean of deduplicated, finite PM2.5 readings per city and run date."""
    readings_df = filter_complete_cases(air, ["value"]).select(
        "air_id", *CITY_DAY, "value"
    )
    return (
        deduplicate_by_id(readings_df, "air_id")
        .groupBy("city_name", "ds")
        .agg(F.count("*").alias("readings"), F.avg("value").alias("day_mean"))
    )


def compute_city_trend(air: DataFrame) -> DataFrame:
    """Return each city's daily means with a rolling average over seven calendar days and the previous day's mean."""
    city_window = Window.partitionBy("city_name").orderBy(F.unix_date("ds"))
    week_window = city_window.rangeBetween(-6, 0)
    previous_day_window = city_window.rangeBetween(-1, -1)
    return daily_means(air).select(
        "*",
        F.count("*").over(week_window).cast("int").alias("week_days"),
        F.avg("day_mean").over(week_window).alias("week_mean"),
        F.max("day_mean").over(previous_day_window).alias("previous_mean"),
    )


def rank_most_polluted_cities(air: DataFrame, top_n: int = 10) -> DataFrame:
    """Each run date's most polluted cities, with their place among all cities on the day before."""
    daily_df = daily_means(air).withColumnRenamed("day_mean", "mean_value")
    ranked_df = add_row_number(
        daily_df, ["ds"], [F.round("mean_value", 6).desc(), "city_name"], "place"
    )
    previous_day_window = (
        Window.partitionBy("city_name").orderBy(F.unix_date("ds")).rangeBetween(-1, -1)
    )
    return (
        ranked_df.withColumn("previous_place", F.max("place").over(previous_day_window))
        .where(F.col("place") <= top_n)
        .select(
            "ds",
            F.col("place").cast("int"),
            "city_name",
            "readings",
            "mean_value",
            "previous_place",
        )
    )


def detect_spikes(
    air: DataFrame, multiplier: float = 3.0, min_days: int = 3
) -> DataFrame:
    """Return readings above both the pollution threshold and `multiplier` times the city's baseline (`usual_value`).

    The baseline averages the city's daily means over the previous seven days and requires `min_days` days of data.
    """
    baseline_window = (
        Window.partitionBy("city_name").orderBy(F.unix_date("ds")).rangeBetween(-7, -1)
    )
    baseline = F.when(
        F.count("*").over(baseline_window) >= min_days,
        F.avg("day_mean").over(baseline_window),
    )
    baselines_df = daily_means(air).select(*CITY_DAY, baseline.alias("usual_value"))
    polluted_df = filter_complete_cases(air, ["value"]).where(
        F.col("value") > POLLUTION_THRESHOLD
    )
    joined_df = lookup_join(
        polluted_df.select("air_id", *CITY_DAY, "value"), baselines_df, CITY_DAY
    )
    spikes_df = joined_df.where(
        F.col("value") > F.round(multiplier * F.col("usual_value"), 6)
    )
    return deduplicate_by_id(
        spikes_df.select("air_id", *CITY_DAY, "value", "usual_value"), "air_id"
    )


def detect_pollution_episodes(
    air: DataFrame, weather: DataFrame, threshold: float = POLLUTION_THRESHOLD
) -> DataFrame:
    """Find each city's episodes of two or more consecutive days with PM2.5 above `threshold`, with mean wind speed."""
    polluted_df = filter_complete_cases(air, ["value"]).where(
        F.col("value") > threshold
    )
    wind_df = filter_valid_city(weather).select(
        "weather_id", *CITY_DAY, finite_or_null("windspeed").alias("windspeed")
    )
    daily_df = aggregate_feeds(
        polluted_df,
        deduplicate_by_id(wind_df, "weather_id"),
        CITY_DAY,
        F.max("value").alias("peak"),
        F.sum("windspeed").alias("wind_total"),
        F.count("windspeed").alias("wind_readings"),
    ).where(F.col("air_rows") > 0)
    epoch_day = F.unix_date("ds")
    episode_id = epoch_day - F.row_number().over(
        Window.partitionBy("city_name").orderBy("ds")
    )
    episodes_df = (
        daily_df.withColumn("spell", episode_id)
        .groupBy("city_name", "spell")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").cast("int").alias("episode_days"),
            F.max("peak").alias("peak_value"),
            F.max_by("ds", F.struct("peak", -epoch_day)).alias("peak_ds"),
            F.try_divide(F.sum("wind_total"), F.sum("wind_readings")).alias(
                "mean_windspeed"
            ),
        )
    )
    return episodes_df.where(F.col("episode_days") >= 2).drop("spell")
