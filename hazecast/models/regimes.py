"""Weather regimes identified by k-means clustering on temperature, wind speed and precipitation."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import WEATHER_FACTORS
from hazecast.functions.numbers import has_multiple_values, weighted_mean
from hazecast.operators.pairs import training_points
from hazecast.session import run_concurrently
from hazecast.workspace import materialize

Centre = tuple[float, ...]

# Regimes are numbered in ascending order of these features.
_CENTRE_SORT_ORDER = ("windspeed", "temperature", "precipitation")
# A centre has converged when it is within this many standard deviations of its cluster's weighted mean.
_CONVERGENCE_TOLERANCE = 0.02


def _compute_feature_scales(points: DataFrame) -> np.ndarray:
    """Return each feature's weighted standard deviation, or 1 for a constant feature."""
    means = points.agg(*map(weighted_mean, WEATHER_FACTORS)).first()
    stddevs = [
        F.when(
            has_multiple_values(name), F.sqrt(weighted_mean((F.col(name) - mean) ** 2))
        ).otherwise(1.0)
        for name, mean in zip(WEATHER_FACTORS, means)
    ]
    return np.array(points.agg(*stddevs).first())


def _fit_best_kmeans(
    points: DataFrame, scales: np.ndarray, k: int, num_inits: int
) -> list[Centre]:
    """Run MLlib's k-means with `num_inits` seeds and return the centres with the lowest training cost."""
    scaled = F.array(
        *(F.col(name) / float(scale) for name, scale in zip(WEATHER_FACTORS, scales))
    )
    vectors = points.select(array_to_vector(scaled).alias("features"), "weight")

    def fit(seed: int):
        return KMeans(
            k=k,
            weightCol="weight",
            tol=_CONVERGENCE_TOLERANCE / 2,
            maxIter=100,
            seed=seed,
        ).fit(vectors)

    best = min(
        run_concurrently(points.sparkSession, fit, range(num_inits)),
        key=lambda model: model.summary.trainingCost,
    )
    return [tuple((centre * scales).tolist()) for centre in best.clusterCenters()]


def _assign_clusters(
    points: DataFrame, centres: list[Centre], scales: np.ndarray
) -> DataFrame:
    """Add the nearest centre's 1-based index as `regime`, and the squared distance to it as `gap`."""

    def squared_distance(centre: Centre) -> Column:
        deltas = [
            (F.col(name) - coord) / float(scale)
            for name, coord, scale in zip(WEATHER_FACTORS, centre, scales)
        ]
        return sum(delta * delta for delta in deltas)

    distances = points.withColumn(
        "gaps", F.array(*map(squared_distance, centres))
    ).withColumn("gap", F.array_min("gaps"))
    return distances.withColumn(
        "regime", F.array_position("gaps", F.col("gap")).cast("int")
    )


def _refine_centres(
    points: DataFrame, centres: list[Centre], scales: np.ndarray, k: int
) -> list[Centre]:
    """Run Lloyd's algorithm to convergence, reinitializing missing or empty clusters at the farthest points."""
    while True:
        centres = sorted(
            centres,
            key=lambda centre: [
                centre[WEATHER_FACTORS.index(name)] for name in _CENTRE_SORT_ORDER
            ],
        )
        clusters = (
            _assign_clusters(points, centres, scales)
            .groupBy("regime")
            .agg(
                F.array(*map(weighted_mean, WEATHER_FACTORS)).alias("mean"),
                F.when(
                    F.count("*") > 1, F.max(F.struct("gap", F.array(*WEATHER_FACTORS)))
                ).alias("outlier"),
            )
            .collect()
        )
        max_shift = max(
            np.linalg.norm(
                np.subtract(cluster.mean, centres[cluster.regime - 1]) / scales
            )
            for cluster in clusters
        )
        outliers = sorted(
            (cluster.outlier for cluster in clusters if cluster.outlier), reverse=True
        )
        new_centres = [
            tuple(point)
            for distance, point in outliers[: k - len(clusters)]
            if distance > 0
        ]
        if (
            max_shift <= _CONVERGENCE_TOLERANCE
            and not new_centres
            and len(clusters) == len(centres)
        ):
            return centres
        centres = [tuple(cluster.mean) for cluster in clusters] + new_centres


def find_regimes(
    air: DataFrame, weather: DataFrame, k: int = 6, num_inits: int = 4
) -> DataFrame:
    """Return one row per regime with its centre, the number of `pairs` assigned to it and their mean PM2.5.

    Distances are computed on features scaled by their standard deviations. Fewer than `k` regimes
    are returned only if there are fewer than `k` distinct feature vectors.
    """
    points = training_points(air, weather, "value", WEATHER_FACTORS).groupBy(
        *WEATHER_FACTORS
    )
    points = materialize(
        points.agg(
            weighted_mean("label").alias("label"), F.sum("weight").alias("weight")
        )
    )
    scales, centres = np.ones(len(WEATHER_FACTORS)), [(0.0,) * len(WEATHER_FACTORS)]
    if sample_points := [
        tuple(row) for row in points.select(*WEATHER_FACTORS).take(k + 1)
    ]:
        scales = _compute_feature_scales(points)
        initial_centres = (
            _fit_best_kmeans(points, scales, k, num_inits)
            if len(sample_points) > k
            else sample_points
        )
        centres = _refine_centres(points, initial_centres, scales, k)

    regimes = (
        _assign_clusters(points, centres, scales)
        .groupBy("regime")
        .agg(F.sum("weight").alias("pairs"), weighted_mean("label").alias("mean_value"))
    )
    centre_cols = [
        F.element_at(F.lit(list(values)), F.col("regime")).alias(name)
        for name, values in zip(WEATHER_FACTORS, zip(*centres))
    ]
    return regimes.select("regime", *centre_cols, "pairs", "mean_value")
