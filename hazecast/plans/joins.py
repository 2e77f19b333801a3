"""Queries that join air and weather readings."""

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.catalog import DAILY_FEATURES, WEATHER_FACTORS
from hazecast.operators import pairs, spatial, time_joins
from hazecast.sources.tables import Tables


def join_air_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join air and weather readings on city and run date, returning every matching pair."""
    air, weather = Tables(spark, data_dir).feeds()
    joined = pairs.join_air_weather(
        air.select("air_id", *schemas.FORMATTED_AIR.names),
        weather.select("weather_id", *schemas.FORMATTED_WEATHER.names),
    )
    key_columns = [*pairs.CITY_DAY, "air_id", "weather_id"]
    return joined.select(*key_columns, *joined.drop(*key_columns).columns)


def join_city_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each air reading to the latest weather reading for the same city and hour."""
    joined = time_joins.join_on_city_and_time(*Tables(spark, data_dir).feeds())
    return joined.withColumnRenamed("period", "hour_utc").select(
        "air_id",
        "city_name",
        "hour_utc",
        "value",
        "pm10",
        "weather_id",
        "weather_utc",
        *WEATHER_FACTORS,
    )


def join_city_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily mean pollution to daily mean weather on city and reading date."""
    return time_joins.join_on_city_and_date(*Tables(spark, data_dir).feeds())


def join_grid_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each air reading to the mean weather for the same half-degree grid cell and hour."""
    joined = time_joins.join_on_coordinates_and_time(*Tables(spark, data_dir).feeds())
    mean_columns = [f"mean_{name}" for name in WEATHER_FACTORS]
    return joined.withColumnRenamed("period", "hour_utc").select(
        "air_id",
        "city_name",
        "lat_cell",
        "lon_cell",
        "hour_utc",
        "value",
        "weather_readings",
        *mean_columns,
    )


def join_nearest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each air reading to its city's nearest weather reading in time, within three hours."""
    return time_joins.join_on_nearest_time(*Tables(spark, data_dir).feeds())


def join_nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each air reading to the nearest weather location on the same day, within 50 km."""
    joined = spatial.join_on_nearest_place(*Tables(spark, data_dir).feeds())
    return joined.select(
        "air_id",
        "ds",
        "city_name",
        "value",
        "weather_id",
        "distance_m",
        *DAILY_FEATURES,
    )
