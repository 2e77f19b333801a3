"""Predict PM2.5 from streaming weather readings using a pretrained model."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast import files
from hazecast.catalog import DAILY_FEATURES, Dataset
from hazecast.functions.numbers import is_finite
from hazecast.models import linear
from hazecast.operators.pairs import training_points
from hazecast.schemas import BIGINT, DATE, DOUBLE, STRING, record
from hazecast.sources.lake import Lake
from hazecast.sources.merged import MergedTable
from hazecast.sources.saved_models import current_version, new_version
from hazecast.streaming.sinks import LakeSink

LIVE_MODEL = "pm2_5_linear"

_READING_SCHEMA = record(
    weather_id=BIGINT, ds=DATE, city_name=STRING, temperature=DOUBLE, windspeed=DOUBLE
)

LIVE_PREDICTIONS = Dataset(
    "combined",
    "analytics",
    "live_predictions",
    record(_READING_SCHEMA, prediction=DOUBLE),
)


def live_predictions(lake: Lake) -> MergedTable:
    return MergedTable.of(lake, LIVE_PREDICTIONS, "ds")


def train_live_model(lake: Lake, air: DataFrame, weather: DataFrame) -> None:
    """Fit and save an OLS model of PM2.5 on temperature and wind speed. Coefficients are null if not unique."""
    fit = linear.fit_least_squares(
        training_points(air, weather, "value", DAILY_FEATURES), [], DAILY_FEATURES
    )
    coefficient_names = linear.coefficient_names(DAILY_FEATURES)
    model = fit.select(
        *(
            F.when(linear.has_unique_solution(), F.col(name)).alias(name)
            for name in coefficient_names
        )
    )
    with new_version(lake, LIVE_MODEL) as path:
        model.write.parquet(path)


def _load_pinned_model(sink: LakeSink) -> Row:
    """Load the model from the stream's checkpoint, copying the current version there on the first start."""
    spark = sink.lake.spark
    pinned_path = f"{sink.checkpoint(LIVE_PREDICTIONS)}/model"
    if "_pinned" not in files.list_names(spark, pinned_path):
        current_path = current_version(sink.lake, LIVE_MODEL)
        if current_path is None:
            raise FileNotFoundError(
                f"The lake at {sink.lake.root} has no model {LIVE_MODEL}. Train it first."
            )
        spark.read.parquet(current_path).write.parquet(pinned_path, "overwrite")
        files.write_text(spark, f"{pinned_path}/_pinned", "")
    return spark.read.parquet(pinned_path).first()


def score_weather(sink: LakeSink, weather: DataFrame) -> list[StreamingQuery]:
    """Append each weather reading once, with the saved model's prediction if its features are finite.

    The model version stays pinned across restarts, even if a newer one is trained.
    """
    model = _load_pinned_model(sink)
    coefficients = {
        name: F.lit(value).cast("double") for name, value in model.asDict().items()
    }
    prediction = F.when(
        is_finite(*DAILY_FEATURES), linear.linear_prediction(DAILY_FEATURES)
    )
    scored = weather.withColumns(coefficients).select(
        *_READING_SCHEMA.names, prediction.alias("prediction")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        live_predictions(sink.lake).append_new(batch_df, "weather_id")

    return [sink.apply(scored, LIVE_PREDICTIONS, process_batch)]
