"""Exact geospatial nearest-neighbour and radius queries without a cross join.

Positions are converted to 3D Cartesian coordinates and indexed in a cubic grid, so the poles and the
antimeridian need no special handling. Points in sparse cells are compared directly. Dense cells are
subdivided, and child cells whose bounding box cannot affect the result are pruned. Evenly
distributed data needs a single join; a dense cluster adds one per level of subdivision.

Queries have the columns `latitude` and `longitude`, points have `lat` and `lon`; all must be valid.
"""

import functools
from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import DAILY_FEATURES
from hazecast.functions.geo import (
    EARTH_RADIUS_M,
    chord_to_arc_m,
    arc_to_chord_m,
    is_valid_position,
    to_cartesian,
)
from hazecast.operators.skew import lookup_join
from hazecast.operators.versions import deduplicate_by_id
from hazecast.workspace import materialize

CELL_POINTS_SETTING = "spark.hazecast.spatial.pointsPerCell"
DEFAULT_CELL_POINTS = 256

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
_MIN_CELL_SIZE_M = 1.0
_GLOBE_EXTENT_M = 2 * EARTH_RADIUS_M + 1
# Distances are compared in whole metres, so bounding box checks allow this margin for rounding.
_DISTANCE_TOLERANCE_M = 1.5
# Rank multiplier for distance: one metre outweighs any difference between two bigint tie-breakers.
_METRE = Decimal(2**64)
_SEARCH = "_search"


class _GridLevel(NamedTuple):
    """One grid level: the points in its sparse cells and the child bounding boxes of its dense cells."""

    points: DataFrame
    boxes: DataFrame | None


def _index(coordinate: Column, cell_size: float) -> Column:
    return F.floor((coordinate + EARTH_RADIUS_M) / cell_size).cast("int")


def _cell_key(cell_size: float) -> Column:
    return F.struct(*(_index(F.col(axis), cell_size).alias(axis) for axis in _AXES))


def _build_grid_levels(
    points: DataFrame, keys: Sequence[str], cell_size: float, *aggregates: Column
) -> Iterator[_GridLevel]:
    """Subdivide dense cells level by level. Each box has its parent `cell`, its own key `child`, and `aggregates`."""
    capacity = int(
        points.sparkSession.conf.get(CELL_POINTS_SETTING, str(DEFAULT_CELL_POINTS))
    )
    cell_keys = [*keys, "cell"]
    bounds = [F.min(axis).alias(f"low_{axis}") for axis in _AXES]
    bounds += [F.max(axis).alias(f"high_{axis}") for axis in _AXES]

    points = materialize(
        points.withColumns(to_cartesian("lat", "lon")).drop("lat", "lon")
    ).withColumn("cell", _cell_key(cell_size))
    while cell_size > _MIN_CELL_SIZE_M:
        dense_cells = (
            points.groupBy(*cell_keys)
            .agg(F.count("*").alias("crowd"))
            .where(F.col("crowd") > capacity)
        )
        dense_cells = materialize(dense_cells)
        if dense_cells.isEmpty():
            break
        flagged_points = materialize(
            lookup_join(points, dense_cells, cell_keys, "left")
        )
        dense_points = flagged_points.where(F.col("crowd").isNotNull()).drop("crowd")
        cell_size /= _SPLITS_PER_AXIS
        boxes = materialize(
            dense_points.groupBy(*cell_keys, _cell_key(cell_size).alias("child")).agg(
                *bounds, *aggregates
            )
        )
        yield _GridLevel(
            flagged_points.where(F.col("crowd").isNull()).drop("crowd"), boxes
        )
        points = dense_points.withColumn("cell", _cell_key(cell_size))
    yield _GridLevel(points, None)


def _explode_top_level_cells(
    queries: DataFrame, radius_m: int | None
) -> tuple[DataFrame, float]:
    """Return one row per query and top-level cell in range, along with the cell size."""
    queries = queries.withColumns(
        {
            f"at_{axis}": coord
            for axis, coord in to_cartesian("latitude", "longitude").items()
        }
    )
    padded_radius = 0.0 if radius_m is None else radius_m + _DISTANCE_TOLERANCE_M
    cell_size = (
        _GLOBE_EXTENT_M if radius_m is None else _SPLITS_PER_AXIS * padded_radius
    )
    for axis in _AXES:
        coord = F.col(f"at_{axis}")
        queries = queries.withColumn(
            axis,
            F.explode(
                F.sequence(
                    _index(coord - padded_radius, cell_size),
                    _index(coord + padded_radius, cell_size),
                )
            ),
        )
    return (
        queries.withColumn("cell", F.struct(*_AXES)).drop(
            *_AXES, "latitude", "longitude"
        ),
        cell_size,
    )


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def _distance_to_point() -> Column:
    return _euclidean_norm(*(F.col(axis) - F.col(f"at_{axis}") for axis in _AXES))


def _distance_bounds_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from a query point to a bounding box."""
    gaps = [
        (F.col(f"low_{a}") - F.col(f"at_{a}"), F.col(f"at_{a}") - F.col(f"high_{a}"))
        for a in _AXES
    ]
    return _euclidean_norm(
        *(F.greatest(*gap, F.lit(0.0)) for gap in gaps)
    ), _euclidean_norm(*(F.least(*gap) for gap in gaps))


def join_nearest_point(
    queries: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    tie_break: Column,
    radius_m: int | None = None,
) -> DataFrame:
    """Left join each query to the nearest point with matching `keys`, and add `distance_m`.

    Ties go to the smallest `tie_break`, which must be an integer. `points` must be unique per key and position.
    """
    cell_keys = [*keys, "cell"]
    point_columns = [
        name for name in points.columns if name not in (*keys, "lat", "lon")
    ]
    queries = materialize(queries.withColumn(_SEARCH, F.monotonically_increasing_id()))
    frontier, cell_size = _explode_top_level_cells(
        queries.select(_SEARCH, *keys, "latitude", "longitude"), radius_m
    )
    frontier = frontier.withColumn(
        "bound",
        F.lit(
            _GLOBE_EXTENT_M
            if radius_m is None
            else arc_to_chord_m(radius_m) + _DISTANCE_TOLERANCE_M
        ),
    )

    # Pack the distance and tie-breaker into one number to select the nearest point without a sort.
    rank = F.col("distance_m") * F.lit(_METRE) + tie_break
    min_distance, max_distance = _distance_bounds_to_box()
    upper_bound = F.min(max_distance + _DISTANCE_TOLERANCE_M).over(
        Window.partitionBy(_SEARCH)
    )

    candidates = []
    for level in _build_grid_levels(points, keys, cell_size):
        matches = lookup_join(frontier, level.points, cell_keys).where(
            _distance_to_point() <= F.col("bound")
        )
        matches = matches.withColumn(
            "distance_m", chord_to_arc_m(_distance_to_point()).cast("int")
        )
        candidates.append(
            matches.select(_SEARCH, rank.alias("rank"), *point_columns, "distance_m")
        )
        if level.boxes is not None:
            boxes = (
                lookup_join(frontier, level.boxes, cell_keys)
                .withColumn("least", min_distance)
                .where("least <= bound")
            )
            boxes = boxes.withColumns(
                {"bound": F.least("bound", upper_bound), "cell": F.col("child")}
            )
            frontier = materialize(
                boxes.where("least <= bound").select(*frontier.columns)
            )
    nearest = (
        functools.reduce(DataFrame.union, candidates)
        .groupBy(_SEARCH)
        .agg(
            *(F.min_by(name, "rank").alias(name) for name in point_columns),
            F.min("distance_m").alias("distance_m"),
        )
    )
    within_radius = (
        nearest if radius_m is None else nearest.where(F.col("distance_m") <= radius_m)
    )
    return queries.join(within_radius, _SEARCH, "left").drop(_SEARCH)


def aggregate_within_radius(
    queries: DataFrame, readings: DataFrame, radius_m: int
) -> DataFrame:
    """Aggregate `value` within `radius_m` of each query into `readings` (count), `total` (sum) and `peak` (max).

    The position columns are dropped, and the remaining columns must uniquely identify a query. Boxes
    entirely inside the radius contribute precomputed aggregates; only boxes on the boundary are expanded.
    """
    points = readings.groupBy("lat", "lon").agg(
        F.count("*").alias("readings"),
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
    )
    aggregates = (
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    frontier, cell_size = _explode_top_level_cells(queries, radius_m)
    inner_radius = arc_to_chord_m(radius_m) - _DISTANCE_TOLERANCE_M
    outer_radius = arc_to_chord_m(radius_m) + _DISTANCE_TOLERANCE_M
    is_within_radius = (_distance_to_point() <= inner_radius) | (
        (_distance_to_point() <= outer_radius)
        & (chord_to_arc_m(_distance_to_point()) <= radius_m)
    )
    min_distance, max_distance = _distance_bounds_to_box()

    query_keys = queries.drop("latitude", "longitude").columns
    columns = [*query_keys, "readings", "total", "peak"]
    partial_results = [
        queries.select(*query_keys, F.lit(0).cast("bigint").alias("readings"))
    ]
    for level in _build_grid_levels(points, [], cell_size, *aggregates):
        partial_results.append(
            lookup_join(frontier, level.points, ["cell"])
            .where(is_within_radius)
            .select(*columns)
        )
        if level.boxes is not None:
            boxes = lookup_join(frontier, level.boxes, ["cell"]).where(
                min_distance <= outer_radius
            )
            boxes = boxes.withColumns(
                {"inside": max_distance <= inner_radius, "cell": F.col("child")}
            )
            boxes = materialize(
                boxes.select(*frontier.columns, "inside", "readings", "total", "peak")
            )
            partial_results.append(boxes.where("inside").select(*columns))
            frontier = boxes.where("NOT inside").select(*frontier.columns)
    combined = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        partial_results,
    )
    return combined.groupBy(*query_keys).agg(*aggregates)


def join_on_nearest_place(
    air: DataFrame, weather: DataFrame, radius_m: int = 50_000
) -> DataFrame:
    """Left join air readings with valid positions to the nearest weather reading with the same run date.

    Ties go to the highest `weather_id`.
    """
    queries = air.where(is_valid_position()).select(
        "air_id", "ds", "city_name", "value", "latitude", "longitude"
    )
    stations = (
        weather.where(is_valid_position())
        .groupBy("ds", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        .agg(
            *(
                F.max_by(name, "weather_id").alias(name)
                for name in ("weather_id", *DAILY_FEATURES)
            )
        )
    )
    return join_nearest_point(
        deduplicate_by_id(queries, "air_id"),
        stations,
        ["ds"],
        F.bitwise_not("weather_id"),
        radius_m,
    )
