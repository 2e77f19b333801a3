"""Outlier-robust linear regression using the Huber loss.

MLlib's Huber regression estimates a scale, so its effective threshold depends on the data. Here the
threshold is fixed in the label's units. Each iteration is one aggregation that returns a few sums.

Small city-days join their distinct labels to their distinct weather readings. Skewed city-days avoid
that join: the loss is piecewise polynomial with two breakpoints, so its sums can be derived from the
cumulative count, sum and sum of squares of the labels at each breakpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.models import linear
from hazecast.operators.filters import filter_complete_cases
from hazecast.operators.pairs import CITY_DAY, training_points
from hazecast.operators.ranking import running_totals
from hazecast.operators.skew import lookup_join, rows_per_task
from hazecast.workspace import materialize

_MAX_STEPS = 500
_GRADIENT_TOLERANCE = 1e-10
_LOSS_TOLERANCE = 1e-13
_DAMPING_FACTOR = 100.0
# Sorting one row per iteration costs about as much as scanning this many materialized pairs.
_PAIRS_PER_SORTED_ROW = 16


class _LossEvaluation(NamedTuple):
    """The mean loss, negative gradient, and curvature inside and outside the threshold for given coefficients."""

    loss: float
    descent: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


class _TrainingPairs(NamedTuple):
    """Weighted `points` for non-skewed city-days, plus label and weather counts for any skewed ones in `crowded`."""

    points: DataFrame
    crowded: DataFrame | None


def _prepare_training_pairs(
    air: DataFrame, weather: DataFrame, label: str, features: Sequence[str]
) -> _TrainingPairs:
    labels = filter_complete_cases(air, [label]).select(
        *CITY_DAY, F.col(label).alias("label")
    )
    readings = labels.unionByName(
        filter_complete_cases(weather, features).select(*CITY_DAY, *features), True
    )
    distinct = materialize(
        readings.groupBy(*readings.columns).agg(F.count("*").alias("copies"))
    )

    num_pairs = F.count("label").cast("double") * F.count(features[0])
    is_skewed = num_pairs > F.greatest(
        F.lit(rows_per_task(air.sparkSession)), _PAIRS_PER_SORTED_ROW * F.count("*")
    )
    skewed_keys = materialize(
        distinct.groupBy(*CITY_DAY).agg(is_skewed.alias("crowded")).where("crowded")
    )
    skewed = (
        None
        if skewed_keys.isEmpty()
        else materialize(lookup_join(distinct, skewed_keys, CITY_DAY, "left_semi"))
    )
    non_skewed = (
        distinct
        if skewed is None
        else lookup_join(distinct, skewed_keys, CITY_DAY, "left_anti")
    )

    labels = non_skewed.where("label IS NOT NULL").select(
        *CITY_DAY, "label", F.col("copies").alias("labels")
    )
    joined = labels.join(
        non_skewed.where("label IS NULL").drop("label"), list(CITY_DAY)
    )
    weight = F.sum(F.col("labels") * F.col("copies")).alias("weight")
    return _TrainingPairs(
        materialize(joined.groupBy("label", *features).agg(weight)), skewed
    )


def _add_point_loss_terms(
    points: DataFrame, fitted: Column, threshold: float
) -> DataFrame:
    """Add each pair's `loss`, negative gradient (`pull`), and `inner` and `outer` curvature terms."""
    residual = F.col("residual")
    abs_residual = F.abs(residual)
    is_inlier = abs_residual <= threshold
    return points.withColumn("residual", F.col("label") - fitted).withColumns(
        {
            "loss": F.when(is_inlier, residual * residual / 2).otherwise(
                threshold * (abs_residual - threshold / 2)
            ),
            "pull": F.when(is_inlier, residual).otherwise(
                threshold * F.signum(residual)
            ),
            "inner": is_inlier.cast("double"),
            "outer": F.when(is_inlier, 0.0).otherwise(
                F.try_divide(F.lit(threshold), abs_residual)
            ),
        }
    )


def _add_skewed_loss_terms(
    df: DataFrame, fitted: Column, threshold: float
) -> DataFrame:
    """Sum the loss terms of each weather reading's pairs into three rows: two breakpoints and an end sentinel.

    The sentinel treats all labels as above the upper breakpoint, and each breakpoint corrects for the labels below it.
    Outside the breakpoints the curvature is set to 1, an upper bound for any single pair.
    """
    side = F.col("side")
    label = F.col("label")
    label_count = F.when(F.col("label").isNotNull(), F.col("copies"))
    exploded = df.withColumn(
        "side", F.explode_outer(F.when(label.isNull(), F.lit([-1, 1, 0])))
    )
    level = F.when(side == 0, np.inf).otherwise(
        F.coalesce(label, fitted + side * threshold)
    )
    moments = {
        f"moment_{power}": F.coalesce(label_count * label**power, F.lit(0.0))
        for power in range(3)
    }
    cumulative = running_totals(
        exploded.withColumn("level", level), CITY_DAY, ["level"], **moments
    ).where(label.isNull())

    level, (count, total, sum_squares) = F.col("level"), map(F.col, moments)
    breakpoint_terms = {
        "loss": side * (sum_squares - 2 * level * total + level * level * count) / 2,
        "pull": side * (total - level * count),
        "inner": side * count,
        "outer": -side * count,
    }
    sentinel_terms = [
        threshold * (total - count * (fitted + threshold / 2)),
        threshold * count,
        F.lit(0.0),
        count,
    ]
    loss_terms = {
        name: F.when(side == 0, base).otherwise(correction)
        for (name, correction), base in zip(breakpoint_terms.items(), sentinel_terms)
    }
    return cumulative.withColumns({**loss_terms, "weight": F.col("copies")})


def _evaluate_loss(
    pairs: _TrainingPairs,
    count: int,
    terms: Sequence[Column],
    threshold: float,
    coefficients: np.ndarray,
) -> _LossEvaluation:
    fitted = sum(
        term * float(coefficient) for term, coefficient in zip(terms, coefficients)
    )
    loss_terms = _add_point_loss_terms(pairs.points, fitted, threshold)
    if pairs.crowded is not None:
        loss_terms = loss_terms.unionByName(
            _add_skewed_loss_terms(pairs.crowded, fitted, threshold),
            allowMissingColumns=True,
        )

    def mean(column: Column) -> Column:
        return F.sum(column * F.col("weight")) / count

    def mean_per_term(column: Column) -> Column:
        return F.array(*(mean(column * term) for term in terms))

    curvatures = (
        F.array(*(mean_per_term(F.col(name) * term) for term in terms))
        for name in ("inner", "outer")
    )
    mean_loss, *derivatives = loss_terms.agg(
        mean(F.col("loss")), mean_per_term(F.col("pull")), *curvatures
    ).first()
    return _LossEvaluation(mean_loss, *map(np.array, derivatives))


def _minimise_loss(
    loss_fn: Callable[[np.ndarray], _LossEvaluation],
    initial_guess: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, float]:
    """Run the damped Newton method. A fully damped step is reweighted least squares, which cannot increase the loss."""
    coefficients = initial_guess
    current = loss_fn(initial_guess)
    damping = 1 / _DAMPING_FACTOR
    for _ in range(_MAX_STEPS):
        if np.abs(current.descent).max() <= _GRADIENT_TOLERANCE * threshold:
            return coefficients, current.loss
        step = np.linalg.lstsq(
            current.inner + damping * current.outer, current.descent
        )[0]
        candidate = loss_fn(coefficients + step)
        has_smaller_gradient = (
            np.abs(candidate.descent).max() < np.abs(current.descent).max()
        )
        if candidate.loss < current.loss or (
            has_smaller_gradient
            and candidate.loss <= current.loss * (1 + _LOSS_TOLERANCE)
        ):
            coefficients = coefficients + step
            current = candidate
            damping = damping / _DAMPING_FACTOR
        elif damping < 1:
            damping = min(1.0, damping * _DAMPING_FACTOR**0.5)
        else:
            return coefficients, current.loss
    raise RuntimeError(f"The robust fit did not settle in {_MAX_STEPS} steps.")


def fit_huber(
    air: DataFrame,
    weather: DataFrame,
    label: str,
    features: Sequence[str],
    threshold: float = 5.0,
) -> DataFrame:
    """Fit a Huber regression and return one row with `pairs`, the coefficients and the final `mean_loss`.

    All columns except `pairs` are null if a least-squares fit would be unreliable.
    """
    ols_fit = materialize(
        linear.fit_least_squares(
            training_points(air, weather, label, features), [], features
        )
    )
    is_reliable, count, mean_label, means, scales, slopes = ols_fit.select(
        linear.is_reliable(),
        "pairs",
        "mean_label",
        F.array(*(f"mean_{name}" for name in features)),
        F.array(*(F.sqrt(linear.variance(name)) for name in features)),
        F.array(*(f"b_{name}" for name in features)),
    ).first()
    names = [*linear.coefficient_names(features), "mean_loss"]
    if not is_reliable:
        return ols_fit.select(
            "pairs", *(F.lit(None).cast("double").alias(name) for name in names)
        )

    terms = [
        F.lit(1.0),
        *(
            (F.col(name) - mean) / scale
            for name, mean, scale in zip(features, means, scales)
        ),
    ]
    loss_fn = partial(
        _evaluate_loss,
        _prepare_training_pairs(air, weather, label, features),
        count,
        terms,
        threshold,
    )
    coefficients, mean_loss = _minimise_loss(
        loss_fn, np.array([mean_label, *np.multiply(slopes, scales)]), threshold
    )
    slopes = coefficients[1:] / scales
    results = [coefficients[0] - slopes @ means, *slopes, mean_loss]
    return ols_fit.select(
        "pairs",
        *(F.lit(float(result)).alias(name) for name, result in zip(names, results)),
    )
