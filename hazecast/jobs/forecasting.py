"""Forecast PM2.5 from hourly weather forecasts using a random forest model persisted in the lake."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import WEATHER_FACTORS, Dataset
from hazecast.models.forest import fit_random_forest, score_predictions
from hazecast.models.prediction import get_latest_forecasts
from hazecast.operators.flatten import flatten_forecasts
from hazecast.operators.pairs import training_points
from hazecast.sources.lake import DailyTable, Lake
from hazecast.sources.saved_models import current_version, new_version

log = logging.getLogger(__name__)

FORECAST_MODEL = "pm2_5_forest"


def train_forecast_model(lake: Lake, air: DataFrame, weather: DataFrame) -> None:
    """Train and save a random forest that predicts PM2.5 from temperature, wind and rain.

    The existing model is left unchanged if there is no training data.
    """
    if model := fit_random_forest(
        training_points(air, weather, "value", WEATHER_FACTORS), WEATHER_FACTORS
    ):
        with new_version(lake, FORECAST_MODEL) as model_path:
            model.save(model_path)


def forecast(lake: Lake, forecasts: DataFrame) -> DataFrame:
    """Score the latest weather forecast for each city and hour with the saved model."""
    model_path = current_version(lake, FORECAST_MODEL)
    if model_path is None:
        log.warning(
            "No forecast model has been trained, so the placeholder is predicted."
        )
    model = PipelineModel.load(model_path) if model_path else None
    return score_predictions(model, get_latest_forecasts(flatten_forecasts(forecasts)))


def publish_forecast(lake: Lake, forecasts: DataFrame, day: date) -> DailyTable:
    """Predict PM2.5 from the weather forecasts fetched on `day`, overwrite that partition and return the table."""
    hourly_predictions = forecast(lake, forecasts.where(F.col("ds") == day)).withColumn(
        "ds", F.lit(day)
    )
    table = lake.table(
        Dataset("combined", "analytics", "forecasts", hourly_predictions.schema)
    )
    table.replace(hourly_predictions, [day])
    return table
