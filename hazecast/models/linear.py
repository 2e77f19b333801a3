"""Grouped least-squares regression in a single pass over weighted training points.

Points are aggregated into *moments*: each group's `pairs` count, means and covariances. Moments are
centred to avoid losing precision to large offsets. They can also be pooled, so overlapping training
sets such as sliding windows or cross-validation folds share one scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName, as_column
from hazecast.functions.numbers import weighted_mean
from hazecast.workspace import materialize

# Minimum pair count and feature correlation matrix determinant required to report coefficients.
MIN_PAIRS = 10
MIN_INDEPENDENCE = 1e-6

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def rmse(prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the RMSE over all pairs that the training points represent."""
    error = as_column(prediction) - F.col("label")
    return F.sqrt(weighted_mean(error * error + F.col("spread")))


def _cov_column_name(a: str, b: str) -> str:
    return "cov_" + "_".join(sorted((a, b)))


def partial_moments(
    points: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute moments per group and distinct weight, to be merged by `pool_moments`.

    Spark's numerically stable covariance is unweighted, so points are also grouped by weight. The result
    is small because a group needs k^2/2 readings to have k distinct weights.
    """
    columns = [*features, "label"]
    partials = points.groupBy(*group_cols, "weight").agg(
        F.sum("weight").alias("pairs"),
        F.avg("spread").alias("spread"),
        *(F.avg(name).alias(f"mean_{name}") for name in columns),
        *(F.min(name).alias(f"min_{name}") for name in columns),
        *(F.max(name).alias(f"max_{name}") for name in columns),
        *(
            F.covar_pop(a, b).alias(_cov_column_name(a, b))
            for a, b in combinations_with_replacement(columns, 2)
        ),
    )
    return partials.drop("weight")


def pool_moments(
    partials: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Merge partial moments into one row per group. A constant column gets a variance of exactly 0."""
    columns = [*features, "label"]
    column_pairs = list(combinations_with_replacement(columns, 2))
    means = [f"mean_{name}" for name in columns]
    pooled = partials.groupBy(*group_cols).agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"),
        F.collect_list(
            F.struct(
                "pairs", *means, *(_cov_column_name(a, b) for a, b in column_pairs)
            )
        ).alias("parts"),
        *(weighted_mean(name, "pairs").alias(name) for name in ("spread", *means)),
        *(
            (F.min(f"min_{name}") < F.max(f"max_{name}")).alias(f"varies_{name}")
            for name in columns
        ),
    )

    def pool_covariance(a: str, b: str) -> Column:
        def add_partial(acc: Column, partial: Column) -> Column:
            correction = (partial[f"mean_{a}"] - F.col(f"mean_{a}")) * (
                partial[f"mean_{b}"] - F.col(f"mean_{b}")
            )
            return acc + partial["pairs"] * (
                partial[_cov_column_name(a, b)] + correction
            )

        covariance = F.try_divide(
            F.aggregate("parts", F.lit(0.0), add_partial), F.col("pairs")
        )
        covariance = F.when(
            F.col(f"varies_{a}") & F.col(f"varies_{b}"), covariance
        ).otherwise(0.0)
        return (
            covariance + F.col("spread") if a == b == "label" else covariance
        ).alias(_cov_column_name(a, b))

    return pooled.select(
        *group_cols, "pairs", *means, *(pool_covariance(a, b) for a, b in column_pairs)
    )


def compute_moments(
    points: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    return pool_moments(
        partial_moments(points, group_cols, features), group_cols, features
    )


def variance(column: str) -> Column:
    """Return the population variance of `column` from a moments table."""
    return F.col(_cov_column_name(column, column))


def solve_least_squares(group_moments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each group's fit on `features`: `intercept`, `b_<feature>`, `rmse`, `r2` and `independence`.

    `independence` is the determinant of the feature correlation matrix. If it is 0, a constant or
    collinear feature was given a zero coefficient, which still yields the least-squares fitted values.
    """
    names = [*features, "label"]

    def get_entry(row: str, column: str) -> Column:
        return F.col(f"_{row}_{column}")

    fits = group_moments.withColumns(
        {
            "independence": F.lit(1.0),
            **{
                f"_{a}_{b}": F.col(_cov_column_name(a, b)) for a in names for b in names
            },
        }
    )
    # Gauss-Jordan elimination on the covariance matrix leaves the coefficients in the label's column.
    for step, pivot in enumerate(features, start=1):
        unexplained = F.try_divide(get_entry(pivot, pivot), variance(pivot))
        is_independent = unexplained > _COLLINEARITY_TOLERANCE
        updates = {
            "independence": F.when(
                is_independent, F.col("independence") * unexplained
            ).otherwise(0.0)
        }
        for column in names[step:]:
            scaled = F.when(
                is_independent,
                F.try_divide(get_entry(pivot, column), get_entry(pivot, pivot)),
            ).otherwise(0.0)
            updates |= {
                f"_{row}_{column}": get_entry(row, column)
                - get_entry(row, pivot) * scaled
                for row in names
            }
            updates[f"_{pivot}_{column}"] = scaled
        fits = fits.withColumns(updates)

    residual_variance = F.greatest(get_entry("label", "label"), F.lit(0.0))
    offset = sum(get_entry(name, "label") * F.col(f"mean_{name}") for name in features)
    return fits.select(
        *group_moments.columns,
        (F.col("mean_label") - offset).alias("intercept"),
        *(get_entry(name, "label").alias(f"b_{name}") for name in features),
        F.sqrt(residual_variance).alias("rmse"),
        (1 - F.try_divide(residual_variance, variance("label"))).alias("r2"),
        "independence",
    )


def fit_least_squares(
    points: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Fit an unregularized model with an intercept per group. Return exactly one row if `group_cols` is empty."""
    return solve_least_squares(compute_moments(points, group_cols, features), features)


def coefficient_names(features: Sequence[str]) -> list[str]:
    return ["intercept", *(f"b_{name}" for name in features)]


def has_unique_solution() -> Column:
    return F.col("independence") > 0


def is_reliable() -> Column:
    """Check that a fit has enough pairs and that its features are not nearly collinear."""
    return (F.col("pairs") >= MIN_PAIRS) & (F.col("independence") >= MIN_INDEPENDENCE)


def null_if_unreliable(*columns: str) -> list[Column]:
    return [F.when(is_reliable(), F.col(name)).alias(name) for name in columns]


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the prediction expression for rows that contain both the features and the fitted coefficients."""
    return F.col("intercept") + sum(
        F.col(f"b_{name}") * F.col(name) for name in features
    )


@dataclass(frozen=True)
class GroupedRegressions:
    """One materialized fit per `group` value. Groups are days or folds, so the fits are small enough to broadcast."""

    group: str
    features: Sequence[str]
    fits: DataFrame

    @classmethod
    def fit(
        cls, points: DataFrame, group: str, features: Sequence[str]
    ) -> "GroupedRegressions":
        return cls(
            group, features, materialize(fit_least_squares(points, [group], features))
        )

    @classmethod
    def fit_on_others(
        cls,
        points: DataFrame,
        group: str,
        features: Sequence[str],
        target_groups: Column,
    ) -> "GroupedRegressions":
        """Fit each group on other groups' points. `target_groups` lists the groups that train on a group's points."""
        partials = partial_moments(points, [group], features).withColumn(
            group, F.explode(target_groups)
        )
        return cls(
            group,
            features,
            materialize(
                solve_least_squares(pool_moments(partials, [group], features), features)
            ),
        )

    @property
    def groups(self) -> list:
        return sorted(row[0] for row in self.fits.select(self.group).collect())

    def where(self, condition: Column) -> "GroupedRegressions":
        """Keep only the fits that meet a condition such as `is_reliable()`."""
        return GroupedRegressions(self.group, self.features, self.fits.where(condition))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column from each group's fit. Groups without a fit get null."""
        coefficients = F.broadcast(
            self.fits.select(self.group, *coefficient_names(self.features))
        )
        prediction = linear_prediction(self.features).alias("prediction")
        return df.join(coefficients, self.group, "left").select(*df.columns, prediction)
