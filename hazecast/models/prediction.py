"""Pollution predictions paired with measured values.

Predictions depend only on the weather, so weather readings are scored before the join with air readings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import DAILY_FEATURES, WEATHER_FACTORS
from hazecast.functions.numbers import is_finite
from hazecast.models.forest import PLACEHOLDER_PREDICTION, GroupedForests
from hazecast.models.linear import GroupedRegressions, is_reliable
from hazecast.operators.filters import filter_complete_cases, filter_valid_time
from hazecast.operators.pairs import (
    CITY_DAY,
    CityDays,
    join_air_weather,
    training_points,
)
from hazecast.operators.skew import lookup_join
from hazecast.operators.versions import deduplicate_by_id, keep_latest

# Takes training points, a group column and the features, and fits one model per group.
Algorithm = Callable[
    [DataFrame, str, Sequence[str]], GroupedForests | GroupedRegressions
]

FOREST: Algorithm = GroupedForests.fit
LINEAR: Algorithm = GroupedRegressions.fit
ALGORITHMS = {"forest": FOREST, "linear": LINEAR}


def predict_daily(
    air: DataFrame, weather: DataFrame, algorithm: Algorithm = FOREST
) -> DataFrame:
    """Join the feeds and predict PM2.5 in-sample from temperature and wind, with one model per run date.

    Days with complete pairs keep only those pairs. Other days keep all pairs and get the placeholder prediction.
    """
    city_days = CityDays.of(air, weather, "value")
    models = algorithm(
        city_days.training_points(weather, DAILY_FEATURES), "ds", DAILY_FEATURES
    )
    has_no_model = ~F.col("ds").isin(models.groups)
    scored = models.score(weather.where(has_no_model | is_finite(*DAILY_FEATURES)))
    scored = scored.withColumn(
        "prediction", F.coalesce("prediction", F.lit(PLACEHOLDER_PREDICTION))
    )
    return city_days.join(air.where(has_no_model | is_finite("value")), scored)


def predict_pollutant(
    air: DataFrame,
    weather: DataFrame,
    label: str,
    features: Sequence[str],
    algorithm: Algorithm = FOREST,
) -> DataFrame:
    """Predict the pollutant `label` from `features` for every complete pair, using one model fitted on all days."""
    constant_group = {"period": F.lit("all")}
    model = algorithm(
        training_points(air, weather, label, features).withColumns(constant_group),
        "period",
        features,
    )
    scored = model.score(
        filter_complete_cases(weather, features).withColumns(constant_group)
    ).drop("period")
    return join_air_weather(filter_complete_cases(air, [label]), scored)


def get_latest_forecasts(forecast_hours: DataFrame) -> DataFrame:
    """Return the most recently fetched valid forecast record for each city and hour."""
    key_cols = ["city_name", "valid_utc"]
    order_cols = ["fetched_at", "forecast_id", "item_index"]
    valid = filter_valid_time(
        filter_complete_cases(forecast_hours, WEATHER_FACTORS), "valid_utc"
    )
    latest = keep_latest(
        valid.select(*key_cols, *order_cols, *WEATHER_FACTORS), key_cols, order_cols
    )
    return latest.select(*key_cols, "forecast_id", *WEATHER_FACTORS)


def estimate_unmeasured(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate PM2.5 for the weather readings of cities that have no valid air reading that day.

    The estimate comes from that day's linear fit on the other cities, and is null if the fit is unreliable.
    """
    fits = GroupedRegressions.fit(
        training_points(air, weather, "value", DAILY_FEATURES), "ds", DAILY_FEATURES
    )
    measured = filter_complete_cases(air, ["value"]).select(*CITY_DAY).distinct()
    readings = filter_complete_cases(weather, DAILY_FEATURES).select(
        "weather_id", *CITY_DAY, *DAILY_FEATURES
    )
    unmeasured = deduplicate_by_id(
        lookup_join(readings, measured, CITY_DAY, "left_anti"), "weather_id"
    )
    return fits.where(is_reliable()).score(unmeasured.select(*readings.columns))
