"""Queries that train, apply and evaluate models predicting pollution from weather."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import DAILY_FEATURES, PREDICTIONS, WEATHER_FACTORS
from hazecast.jobs.forecasting import forecast, train_forecast_model
from hazecast.models import evaluation, linear, prediction
from hazecast.models.regimes import find_regimes
from hazecast.models.robust import fit_huber
from hazecast.operators.pairs import CITY_DAY, training_points
from hazecast.quality.forecasts import pollution_errors
from hazecast.sources.lake import Lake
from hazecast.sources.tables import Tables

_PAIR_KEYS = (*CITY_DAY, "air_id", "weather_id")


def _read_feeds(
    spark: SparkSession, data_dir: str, label: str, features: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    air, weather = Tables(spark, data_dir).feeds()
    return air.select(*CITY_DAY, "air_id", label), weather.select(
        *CITY_DAY, "weather_id", *features
    )


def _store_combined(entity: str, scored: DataFrame) -> DataFrame:
    table = Lake.temporary(scored.sparkSession).table(
        replace(PREDICTIONS, entity=entity, schema=scored.schema)
    )
    table.replace(scored)
    return table.read()


def linear_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily combine job with linear regression instead of a random forest."""
    air, weather = _read_feeds(spark, data_dir, "value", DAILY_FEATURES)
    scored = prediction.predict_daily(air, weather, prediction.LINEAR)
    return _store_combined(
        "linear_predictions",
        scored.select(*_PAIR_KEYS, "value", *DAILY_FEATURES, "prediction"),
    )


def predict_pm10_with_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one random forest on temperature, wind and rain over all days and return measured and predicted PM10."""
    scored = prediction.predict_pollutant(
        *_read_feeds(spark, data_dir, "pm10", WEATHER_FACTORS), "pm10", WEATHER_FACTORS
    )
    return _store_combined(
        "pm10_predictions",
        scored.select(*_PAIR_KEYS, "pm10", *WEATHER_FACTORS, "prediction"),
    )


def forecast_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's hourly PM2.5 by applying a saved random forest to the latest weather forecasts."""
    tables = Tables(spark, data_dir)
    lake = Lake.temporary(spark)
    train_forecast_model(lake, *tables.feeds())
    return forecast(lake, tables.read("raw_forecasts"))


def pollution_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate hourly PM2.5 forecasts against later observations, by lead time in days."""
    tables = Tables(spark, data_dir)
    return pollution_errors(tables.read("forecast_history"), *tables.feeds())


def estimate_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute PM2.5 from the weather where a city has no valid air reading to show on the map."""
    return prediction.estimate_unmeasured(*Tables(spark, data_dir).feeds())


def linear_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear models of PM2.5 and PM10 on the full history, with and without rain."""
    return evaluation.compare_linear_models(*Tables(spark, data_dir).feeds())


def city_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per city to compare how PM2.5 responds to temperature and wind."""
    training_data = training_points(
        *Tables(spark, data_dir).feeds(), "value", DAILY_FEATURES
    )
    fits = linear.fit_least_squares(training_data, ["city_name"], DAILY_FEATURES)
    return fits.select(
        "city_name",
        "pairs",
        *linear.null_if_unreliable(*linear.coefficient_names(DAILY_FEATURES), "rmse")
    )


def robust_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM2.5 on temperature and wind with Huber loss to limit the influence of smoke events and spikes."""
    return fit_huber(*Tables(spark, data_dir).feeds(), "value", DAILY_FEATURES)


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the weather into six regimes and summarize PM2.5 for each."""
    return find_regimes(*Tables(spark, data_dir).feeds())


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last seven days and predict their PM2.5 with a random forest trained on earlier days."""
    scored = evaluation.predict_held_out_days(
        *_read_feeds(spark, data_dir, "value", DAILY_FEATURES)
    )
    return scored.select(*_PAIR_KEYS, "value", *DAILY_FEATURES, "prediction")


def model_choice_by_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear regression and random forest using five-fold cross-validation over run dates."""
    return evaluation.cross_validate(*Tables(spark, data_dir).feeds())


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's prediction errors using a linear model trained on the preceding week."""
    return evaluation.backtest(*Tables(spark, data_dir).feeds())


def weather_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature importance of temperature, wind and rain in the linear and random forest PM2.5 models."""
    return evaluation.feature_importance(*Tables(spark, data_dir).feeds())
