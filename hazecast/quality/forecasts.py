"""Evaluation of weather forecasts, and the pollution forecasts derived from them, against observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import WEATHER_FACTORS
from hazecast.functions.numbers import finite_or_null, is_finite
from hazecast.functions.times import DAY, HOUR, floor_time, to_micros
from hazecast.models.forest import fit_random_forest, score_predictions
from hazecast.operators.filters import filter_valid_city, filter_valid_time
from hazecast.operators.flatten import flatten_forecasts
from hazecast.operators.pairs import training_points
from hazecast.operators.skew import find_hot_keys
from hazecast.operators.versions import deduplicate_by_id

_CITY_HOUR = ["city_name", "hour_utc"]


def _with_utc_hour(df: DataFrame, time_column: str) -> DataFrame:
    return filter_valid_time(filter_valid_city(df), time_column).withColumn(
        "hour_utc", floor_time(time_column, HOUR)
    )


def _hourly_means(
    readings: DataFrame, id_column: str, time_column: str, measures: Sequence[str]
) -> DataFrame:
    deduplicated = deduplicate_by_id(
        _with_utc_hour(readings, time_column).select(id_column, *_CITY_HOUR, *measures),
        id_column,
    )
    return deduplicated.groupBy(*_CITY_HOUR).agg(
        *(F.avg(finite_or_null(name)).alias(f"observed_{name}") for name in measures)
    )


def _join_observations(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Join forecasts to observed means on city and hour, adding `lead` in microseconds and dropping negative leads."""
    lead_time = (F.unix_micros("valid_utc") - F.unix_micros("fetched_at")).alias("lead")
    forecast_hours = _with_utc_hour(
        flatten_forecasts(deduplicate_by_id(forecasts, "forecast_id")), "valid_utc"
    )
    hot_keys = find_hot_keys(
        _CITY_HOUR, _with_utc_hour(flatten_forecasts(forecasts), "valid_utc")
    )
    return hot_keys.join(
        forecast_hours.select(*_CITY_HOUR, lead_time, *WEATHER_FACTORS).where(
            "lead >= 0"
        ),
        observed,
    )


def _error_metrics(error: Column) -> list[Column]:
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]


def forecast_errors(
    forecasts: DataFrame, weather: DataFrame, bucket_hours: int = 6
) -> DataFrame:
    """Compute error metrics per weather factor and lead-time bucket against the mean reading per city and UTC hour.

    Lead time runs from a forecast's fetch time to its valid time. Negative lead times are excluded.
    """
    lead_bucket = (
        F.floor(F.col("lead") / to_micros(bucket_hours * HOUR)) * bucket_hours
    ).cast("int")
    joined = _join_observations(
        forecasts, _hourly_means(weather, "weather_id", "weather_utc", WEATHER_FACTORS)
    )
    error_columns = [
        (F.col(name) - F.col(f"observed_{name}")).alias(name)
        for name in WEATHER_FACTORS
    ]
    return (
        joined.withColumn("lead_hours_from", lead_bucket)
        .unpivot("lead_hours_from", error_columns, "factor", "error")
        .where(is_finite("error"))
        .groupBy("factor", "lead_hours_from")
        .agg(F.count("*").alias("forecast_hours"), *_error_metrics(F.col("error")))
    )


def pollution_errors(
    forecasts: DataFrame, air: DataFrame, weather: DataFrame
) -> DataFrame:
    """Evaluate PM2.5 predicted from forecast weather against each UTC hour's mean reading, by whole days of lead time.

    To avoid data leakage, the random forest is trained only on readings fetched before the first forecast.
    """
    training_cutoff = forecasts.agg(F.min(F.unix_micros("fetched_at"))).first()[0]
    before_cutoff = F.unix_micros("fetched_at") < F.lit(training_cutoff)
    training_data = training_points(
        air.where(before_cutoff), weather.where(before_cutoff), "value", WEATHER_FACTORS
    )
    observed = _hourly_means(
        air.where(is_finite("value")), "air_id", "timestamp_utc", ["value"]
    )
    joined = _join_observations(forecasts, observed).where(is_finite(*WEATHER_FACTORS))
    scored = score_predictions(
        fit_random_forest(training_data, WEATHER_FACTORS), joined
    )
    return scored.groupBy(
        F.floor(F.col("lead") / to_micros(DAY)).cast("int").alias("lead_days")
    ).agg(
        F.count("*").alias("matches"),
        F.avg("observed_value").alias("mean_measured"),
        F.avg("prediction").alias("mean_prediction"),
        *_error_metrics(F.col("prediction") - F.col("observed_value")),
    )
