"""Out-of-sample model evaluation and feature importance."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import DAILY_FEATURES, POLLUTANTS, WEATHER_FACTORS
from hazecast.functions.numbers import weighted_mean
from hazecast.models import linear
from hazecast.models.forest import GroupedForests, fit_random_forest, score_predictions
from hazecast.models.linear import GroupedRegressions
from hazecast.operators.filters import filter_complete_cases
from hazecast.operators.pairs import CITY_DAY, join_air_weather, training_points
from hazecast.operators.ranking import running_totals_per_key
from hazecast.sources.lake import run_dates
from hazecast.workspace import materialize


def predict_held_out_days(
    air: DataFrame, weather: DataFrame, days: int = 7
) -> DataFrame:
    """Predict PM2.5 for the complete pairs of the last `days` run dates, using a forest trained on earlier dates."""
    points = materialize(
        training_points(air, weather, "value", DAILY_FEATURES).drop("city_name")
    )
    is_held_out = F.col("ds").isin(run_dates(points)[-days:])
    model = fit_random_forest(points.where(~is_held_out), DAILY_FEATURES)
    scored = score_predictions(
        model, filter_complete_cases(weather.where(is_held_out), DAILY_FEATURES)
    )
    return join_air_weather(
        filter_complete_cases(air.where(is_held_out), ["value"]), scored
    )


def cross_validate(air: DataFrame, weather: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return the per-fold test RMSE of the training-mean baseline, linear regression and random forest.

    Folds are split by run date to avoid leakage between correlated readings from the same day.
    """
    points = training_points(air, weather, "value", DAILY_FEATURES)
    points = materialize(
        points.withColumn("fold", F.pmod(F.unix_date("ds"), F.lit(num_folds))).drop(
            *CITY_DAY
        )
    )
    other_folds = F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    forests = GroupedForests.fit(
        points.withColumn("fold", F.explode(other_folds)), "fold", DAILY_FEATURES
    )
    regressions = GroupedRegressions.fit_on_others(
        points, "fold", DAILY_FEATURES, other_folds
    )

    predictions = {
        "rmse_mean": F.col("mean_label"),
        "rmse_linear": F.when(
            linear.has_unique_solution(), linear.linear_prediction(DAILY_FEATURES)
        ),
        "rmse_forest": F.col("prediction"),
    }
    errors = (
        forests.score(points)
        .join(F.broadcast(regressions.fits), "fold", "left")
        .groupBy("fold")
        .agg(
            F.sum("weight").alias("test_pairs"),
            *(
                linear.rmse(prediction).alias(name)
                for name, prediction in predictions.items()
            ),
        )
    )
    forest_wins = F.col("rmse_forest") < F.col("rmse_linear")
    return errors.withColumn(
        "winner", F.when(forest_wins, "forest").when(~forest_wins, "linear")
    )


def backtest(air: DataFrame, weather: DataFrame, training_days: int = 7) -> DataFrame:
    """Return error metrics per run date for a linear model fitted on the preceding `training_days` days."""
    points = materialize(training_points(air, weather, "value", DAILY_FEATURES))
    test_dates = F.array(
        *(F.date_add("ds", offset) for offset in range(1, training_days + 1))
    )
    regressions = GroupedRegressions.fit_on_others(
        points, "ds", DAILY_FEATURES, test_dates
    )

    scored = regressions.where(linear.is_reliable()).score(points)
    errors = scored.groupBy("ds").agg(
        F.sum("weight").alias("test_pairs"),
        linear.rmse("prediction").alias("rmse"),
        weighted_mean(F.col("prediction") - F.col("label")).alias("bias"),
    )
    absolute_errors = _absolute_errors(
        filter_complete_cases(air, ["value"]), scored.dropna(subset="prediction")
    )
    return (
        errors.join(regressions.fits.select("ds", "pairs"), "ds", "left")
        .join(absolute_errors, "ds", "left")
        .withColumns(
            {
                "train_pairs": F.coalesce("pairs", F.lit(0)),
                "mae": F.col("absolute_error") / F.col("test_pairs"),
            }
        )
        .select("ds", "train_pairs", "test_pairs", "rmse", "mae", "bias")
    )


def _absolute_errors(air: DataFrame, scored_weather: DataFrame) -> DataFrame:
    """Sum |prediction - value| over each run date's pairs without a many-to-many join.

    A city's observed and predicted values are sorted together. Each is added once for every smaller
    value of the other kind and subtracted once for every larger one.
    """
    measured = air.select(
        *CITY_DAY, F.col("value").alias("level"), F.lit(True).alias("is_value")
    )
    predicted = scored_weather.select(*CITY_DAY, "prediction", F.lit(False))
    level_counts = (
        measured.union(predicted)
        .groupBy(*CITY_DAY, "level")
        .agg(
            F.count_if("is_value").alias("values"),
            F.count_if(~F.col("is_value")).alias("predictions"),
        )
    )
    cumulative = running_totals_per_key(
        level_counts,
        CITY_DAY,
        ["level"],
        values_upto="values",
        predictions_upto="predictions",
    )
    level = F.col("level")
    num_values = F.col("values")
    num_predictions = F.col("predictions")
    pairs_with_max_at_level = num_values * F.col(
        "predictions_upto"
    ) + num_predictions * (F.col("values_upto") - num_values)
    pairwise_sum = F.sum(level * num_values) * F.sum(num_predictions) + F.sum(
        level * num_predictions
    ) * F.sum(num_values)
    error = F.when(
        F.sum(num_predictions) > 0,
        2 * F.sum(level * pairs_with_max_at_level) - pairwise_sum,
    )
    city_errors = cumulative.groupBy(*CITY_DAY).agg(error.alias("absolute_error"))
    return city_errors.groupBy("ds").agg(
        F.sum("absolute_error").alias("absolute_error")
    )


def compare_linear_models(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit least squares for each pollutant over all days, with and without precipitation, using a single join."""
    model_keys = ["pollutant", "with_rain"]
    pollutants = [F.col(column).alias(name) for name, column in POLLUTANTS.items()]
    levels = air.unpivot(list(CITY_DAY), pollutants, "pollutant", "level")
    rain_flags = F.explode(F.lit([False, True]))
    # Models that exclude precipitation also train on readings where it is missing.
    precipitation = F.when(F.col("with_rain"), F.col("precipitation")).otherwise(0.0)
    weather_variants = weather.withColumn("with_rain", rain_flags).withColumn(
        "precipitation", precipitation
    )
    points = training_points(
        levels, weather_variants, "level", WEATHER_FACTORS, model_keys
    )

    all_pollutants = air.sparkSession.range(1).select(
        F.explode(F.lit(list(POLLUTANTS))).alias("pollutant")
    )
    observed_moments = materialize(
        linear.compute_moments(points, model_keys, WEATHER_FACTORS)
    )
    moments = (
        all_pollutants.withColumn("with_rain", rain_flags)
        .join(observed_moments, model_keys, "left")
        .fillna({"pairs": 0})
    )

    def summarize_fits(
        model_moments: DataFrame, features: tuple[str, ...]
    ) -> DataFrame:
        results = linear.null_if_unreliable(
            *linear.coefficient_names(features), "rmse", "r2"
        )
        return linear.solve_least_squares(model_moments, features).select(
            *model_keys, "pairs", *results
        )

    return summarize_fits(moments.where("with_rain"), WEATHER_FACTORS).unionByName(
        summarize_fits(moments.where("NOT with_rain"), DAILY_FEATURES),
        allowMissingColumns=True,
    )


def feature_importance(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each weather factor's forest importance and the linear PM2.5 R-squared with it alone and without it."""
    points = materialize(
        training_points(air, weather, "value", WEATHER_FACTORS).drop(*CITY_DAY)
    )
    forest = fit_random_forest(points, WEATHER_FACTORS)
    importances = (
        forest.stages[-1].featureImportances.toArray()
        if forest
        else [0.0] * len(WEATHER_FACTORS)
    )
    moments = materialize(linear.compute_moments(points, [], WEATHER_FACTORS)).where(
        linear.variance("label") > 0
    )

    def with_r2(df: DataFrame, name: str, features: list[str]) -> DataFrame:
        return linear.solve_least_squares(df, features).select(
            *df.columns, F.col("r2").alias(name)
        )

    def summarize_factor(factor: str, importance: float) -> DataFrame:
        other_factors = [name for name in WEATHER_FACTORS if name != factor]
        return with_r2(
            with_r2(moments, "r2_alone", [factor]), "r2_without", other_factors
        ).select(
            F.lit(factor).alias("factor"),
            "r2_alone",
            "r2_without",
            F.lit(float(importance)).alias("forest_importance"),
        )

    return functools.reduce(
        DataFrame.union, map(summarize_factor, WEATHER_FACTORS, importances)
    )
