"""Health categories for measured pollution, based on the US Air Quality Index (AQI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import finite_or_null
from hazecast.functions.times import utc_date
from hazecast.operators.filters import filter_valid_city, filter_valid_time
from hazecast.operators.versions import deduplicate_by_id

# 2024 AQI breakpoints: each category's upper bounds for the index, daily PM2.5 and daily PM10 in µg/m³.
AQI_CATEGORIES = (
    ("good", 50, 9.0, 54),
    ("moderate", 100, 35.4, 154),
    ("unhealthy for sensitive groups", 150, 55.4, 254),
    ("unhealthy", 200, 125.4, 354),
    ("very unhealthy", 300, 225.4, 424),
    ("hazardous", 500, 325.4, 604),
)
_NAMES, _TOP_INDEXES, _TOP_PM2_5, _TOP_PM10 = zip(*AQI_CATEGORIES)


def _pollutant_aqi(
    mean: Column, breakpoints: Sequence[float], steps_per_unit: int
) -> Column:
    """Truncate a daily mean to a multiple of `1 / steps_per_unit` and linearly interpolate its AQI, capped at 500."""
    steps = F.floor(F.round(mean * steps_per_unit, 6))
    aqi = F.when(mean <= 0, 0).when(mean >= breakpoints[-1], _TOP_INDEXES[-1])
    lower_steps = lower_aqi = 0
    for upper_concentration, upper_aqi in zip(breakpoints, _TOP_INDEXES):
        upper_steps = round(upper_concentration * steps_per_unit)
        aqi_offset = (
            (steps - lower_steps)
            * (upper_aqi - lower_aqi)
            / (upper_steps - lower_steps)
        )
        aqi = aqi.when(steps <= upper_steps, F.floor(lower_aqi + aqi_offset + 0.5))
        lower_steps = upper_steps + 1
        lower_aqi = upper_aqi + 1
    return aqi.cast("int")


def compute_daily_aqi(air: DataFrame) -> DataFrame:
    """Compute the AQI, dominant pollutant and category per city and UTC reading date."""
    readings_df = filter_valid_time(filter_valid_city(air), "timestamp_utc").select(
        "air_id",
        "city_name",
        utc_date("timestamp_utc").alias("reading_date"),
        "value",
        "pm10",
    )
    daily_df = (
        deduplicate_by_id(readings_df, "air_id")
        .groupBy("city_name", "reading_date")
        .agg(
            *(
                F.avg(finite_or_null(name)).alias(f"mean_{name}")
                for name in ("value", "pm10")
            )
        )
        .dropna(how="all", subset=["mean_value", "mean_pm10"])
    )
    pm2_5_aqi = _pollutant_aqi(F.col("mean_value"), _TOP_PM2_5, steps_per_unit=10)
    pm10_aqi = _pollutant_aqi(F.col("mean_pm10"), _TOP_PM10, steps_per_unit=1)
    aqi = F.col("aqi")
    return (
        daily_df.withColumn("fine", pm2_5_aqi)
        .withColumn("aqi", F.greatest("fine", pm10_aqi))
        .withColumn(
            "leading_pollutant", F.when(F.col("fine") == aqi, "pm2_5").otherwise("pm10")
        )
        .withColumn(
            "category",
            F.coalesce(
                *(
                    F.when(aqi <= upper, name)
                    for name, upper in zip(_NAMES, _TOP_INDEXES)
                )
            ),
        )
        .drop("fine")
    )
