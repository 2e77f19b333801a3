"""Random forests from Spark MLlib, fitted on weighted training points."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import weighted_mean
from hazecast.session import run_concurrently
from hazecast.workspace import cached, materialize

# Fallback prediction when there is no training data.
PLACEHOLDER_PREDICTION = 0.0

# Mean labels are rounded because their low-order bits depend on floating-point summation order.
_LABEL_DECIMALS = 9


@dataclass(frozen=True)
class ForestSettings:
    """Settings that, with the training points, fully determine a forest regardless of session or input partitioning.

    There are only two or three features, so every split considers all of them to avoid missing the informative one.

    Points are hash-partitioned by their features into `partitions` partitions, one per task, and MLlib draws its
    bootstrap samples per partition. It samples whole rows, so a point whose weight exceeds `largest_share` of the
    total is first split into rows within that limit, or into single pairs.
    """

    trees: int = 10
    depth: int = 5
    features_per_split: str = "all"
    seed: int = 42
    partitions: int = 8
    largest_share: float = 0.0005

    def regressor(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=self.features_per_split,
            seed=self.seed,
        )


# Per-group forests are fitted concurrently, so each needs fewer tasks to keep a cluster busy.
GROUP_SETTINGS = ForestSettings(partitions=2)


def aggregate_training_points(
    points: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge training points with identical features, which no tree split can separate.

    Measurements have low precision, so the table that training repeatedly scans barely grows as history
    accumulates.
    """
    label = F.round(weighted_mean("label"), _LABEL_DECIMALS).alias("label")
    return points.groupBy(*group_cols, *features).agg(
        label, F.sum("weight").alias("weight")
    )


def _store_training_rows(
    points: DataFrame, features: Sequence[str], group: str, settings: ForestSettings
) -> DataFrame:
    """Materialize each group's aggregated points, splitting large weights so no bootstrap sample drops them whole."""
    max_weight = F.greatest(F.floor(F.col("pairs") * settings.largest_share), F.lit(1))
    num_splits = F.ceil(F.col("weight") / max_weight).cast("int")
    weights = F.explode(F.array_repeat(F.col("weight") / num_splits, num_splits)).alias(
        "weight"
    )
    partition_id = F.pmod(F.hash(*features), settings.partitions)
    with cached(aggregate_training_points(points, features, [group])) as aggregated:
        pair_counts = F.broadcast(
            aggregated.groupBy(group).agg(F.sum("weight").alias("pairs"))
        )
        rebalanced = (
            aggregated.withColumn("part", partition_id)
            .hint("rebalance", group, "part")
            .join(pair_counts, group)
        )
        return materialize(rebalanced.select(group, *features, "label", weights), group)


def _repartition_deterministically(
    df: DataFrame, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    return df.repartition(settings.partitions, *features).sortWithinPartitions(
        *features
    )


def assemble_features(features: Sequence[str]) -> VectorAssembler:
    """Return an assembler that combines the columns, in order and unscaled, into the `features` vector."""
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def fit_random_forest(
    points: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> PipelineModel | None:
    """Fit a random forest that predicts `label` from `features`. Return None if there are no training points."""
    training_rows = _store_training_rows(
        points.withColumn("everything", F.lit(0)), features, "everything", settings
    )
    if training_rows.isEmpty():
        return None
    pipeline = Pipeline(stages=[assemble_features(features), settings.regressor()])
    return pipeline.fit(
        _repartition_deterministically(training_rows, features, settings)
    )


def score_predictions(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a `prediction` column, using the placeholder if `model` is None. Features must be finite."""
    if model is None:
        return df.withColumn("prediction", F.lit(PLACEHOLDER_PREDICTION))
    return model.transform(df).drop("features")


@dataclass(frozen=True)
class GroupedForests:
    """One forest per value of a low-cardinality `group` column, such as the run date or fold."""

    group: str
    features: Sequence[str]
    forests: Mapping[Hashable, RandomForestRegressionModel]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        group: str,
        features: Sequence[str],
        settings: ForestSettings = GROUP_SETTINGS,
    ) -> "GroupedForests":
        """Prepare all groups in one pass, then run concurrent distributed fits, one per partition directory."""
        training_rows = _store_training_rows(points, features, group, settings)
        values = sorted(
            row[group] for row in training_rows.select(group).distinct().collect()
        )

        def fit_group(value: Hashable) -> RandomForestRegressionModel:
            regressor = settings.regressor().setPredictionCol(
                f"prediction_{values.index(value)}"
            )
            # Filter first to get partition pruning: Spark does not push predicates down through the assembler.
            group_rows = _repartition_deterministically(
                training_rows.where(F.col(group) == value).drop(group),
                features,
                settings,
            )
            return regressor.fit(assemble_features(features).transform(group_rows))

        return cls(
            group,
            features,
            dict(zip(values, run_concurrently(points.sparkSession, fit_group, values))),
        )

    @property
    def groups(self) -> list:
        return list(self.forests)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column from each group's forest in one scan. Groups without a forest get null.

        Spark inlines each forest into its own CASE WHEN branch, so only the matching forest is evaluated per row.
        """
        scored = PipelineModel(
            [assemble_features(self.features), *self.forests.values()]
        ).transform(df)
        prediction = F.when(F.col(self.group).isNull(), F.lit(None).cast("double"))
        for value, forest in self.forests.items():
            prediction = prediction.when(
                F.col(self.group) == value, F.col(forest.getPredictionCol())
            )
        return scored.select(*df.columns, prediction.alias("prediction"))
