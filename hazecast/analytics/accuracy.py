"""Accuracy metrics for stored predictions. The daily models are evaluated in-sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.analytics.scopes import summarize_by_scope
from hazecast.catalog import DAILY_FEATURES
from hazecast.functions.numbers import is_finite, has_multiple_values
from hazecast.operators.ranking import add_row_number, summarize_histogram


def filter_model_predictions(scored: DataFrame) -> DataFrame:
    """Return rows scored by a model. Placeholder predictions occur only on incomplete rows."""
    return scored.where(is_finite("value", *DAILY_FEATURES, "prediction"))


def accuracy_by_scope(scored: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, bias and R-squared overall, per run date and per city in a single scan."""
    error = F.col("prediction") - F.col("value")
    mse = F.avg(error * error)
    return summarize_by_scope(
        filter_model_predictions(scored),
        F.count("*").alias("row_count"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.when(
            has_multiple_values("value"), 1 - F.try_divide(mse, F.var_pop("value"))
        ).alias("r2"),
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compare measured and predicted PM2.5 by prediction decile."""
    predictions_df = filter_model_predictions(scored).select(
        "prediction", "row_id", "value"
    )
    decile = F.expr(f"10 * (place - 1) DIV {max(predictions_df.count(), 1)} + 1").cast(
        "int"
    )
    histogram_df = (
        add_row_number(predictions_df, [], ["prediction", "row_id"], "place")
        .groupBy(decile.alias("decile"), "value")
        .agg(
            F.count("*").alias("weight"),
            F.min("prediction").alias("least"),
            F.max("prediction").alias("greatest"),
            F.sum("prediction").alias("predicted"),
        )
    )
    deciles_df = summarize_histogram(
        histogram_df,
        ["decile"],
        F.min("least").alias("min_prediction"),
        F.max("greatest").alias("max_prediction"),
        (F.sum("predicted") / F.sum("weight")).alias("mean_prediction"),
    )
    return deciles_df.withColumnRenamed("total", "row_count").select(
        "decile",
        "row_count",
        "min_prediction",
        "max_prediction",
        "mean_prediction",
        "mean_value",
        "median_value",
    )


def largest_residuals(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` readings by absolute residual per run date. Each task shuffles only its local top rows."""
    rank_window = Window.partitionBy("ds").orderBy(F.abs("residual").desc(), "row_id")
    return (
        filter_model_predictions(scored)
        .withColumn("residual", F.col("value") - F.col("prediction"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("ds", "place", "row_id", "city_name", "value", "prediction", "residual")
    )
