"""Test the generic operators against brute-force implementations on adversarial inputs."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.operators import spatial
from hazecast.operators.components import connected_components
from hazecast.operators.flatten import flatten_if_present
from hazecast.operators.ranking import (
    running_totals,
    running_totals_per_key,
    summarize_histogram,
)
from hazecast.operators.skew import find_hot_keys, lookup_join, pair_join
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def test_hot_keys_are_split_on_each_skewed_side(spark):
    left_keys = ["left"] * 200 + ["right", "both"] * 3 + ["both"] * 20
    right_keys = ["right"] * 200 + ["both"] * 9
    left = create_df(spark, "a int, key string", enumerate([*left_keys, "cold", None]))
    right = create_df(
        spark, "b int, key string", enumerate([*right_keys, "left", "cold", None])
    )
    hot_keys = find_hot_keys(["key"], left, right)
    assert (len(hot_keys.left_splits), len(hot_keys.right_splits)) == (2, 2)
    assert_same_rows(hot_keys.join(left, right), left.join(right, "key"))

    left, right, join_keys = hot_keys.salt(left, right)
    assert (
        left.join(right, join_keys)
        .groupBy(*join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 50
    )


def test_two_sided_skew_replicates_rows_by_sqrt_of_salt_bucket_count(spark):
    left, right = (
        create_df(spark, f"{name} int, key string", enumerate(["both"] * 100))
        for name in "ab"
    )
    hot_keys = find_hot_keys(["key"], left, right)
    assert hot_keys.parts == 625 and [
        side.count() for side in hot_keys.salt(left, right)[:2]
    ] == [2500, 2500]
    assert_same_rows(hot_keys.join_pairs(left, right), left.join(right, "key"))


def test_pair_join_spreads_duplicates_across_partitions_with_broadcastable_side(spark):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    duplicates = spark.range(0, 160, 1, 16).select((F.col("id") >= 0).alias("key"))
    pairs = pair_join(
        duplicates,
        create_df(spark, "b int, key boolean", enumerate([True] * 3)),
        ["key"],
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 480 and max(partition_sizes) <= 120


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark, "a int, key string", enumerate(["hot", "unknown", None] * 80 + ["cold"])
    )
    lookup = create_df(
        spark, "b int, key string", enumerate(["hot", "hot", "cold", "unused", None])
    )
    assert_same_rows(lookup_join(df, lookup, ["key"], how), df.join(lookup, "key", how))


@pytest.mark.parametrize("add_totals", [running_totals, running_totals_per_key])
def test_running_totals_accumulate_across_partitions(spark, add_totals):
    groups = {
        None: range(400),
        "a": range(3),
        "big": range(900),
        "c": range(1),
        "d": range(200),
    }
    rows = [(name, number) for name, numbers in groups.items() for number in numbers]
    random.Random(0).shuffle(rows)
    totals = add_totals(
        create_df(spark, "name string, n int", rows), ["name"], [F.desc("n")], total="n"
    )
    expected = [
        (name, *step)
        for name, n in groups.items()
        for step in zip(reversed(n), accumulate(reversed(n)))
    ]
    assert_same_rows(totals, expected)


def test_weighted_medians(spark):
    rows = [
        ("even", 1.0, 2),
        ("even", 4.0, 1),
        ("even", 10.0, 1),
        ("odd", 1.0, 1),
        ("odd", 7.0, 2),
        ("one", 5.0, 1),
    ]
    summary = summarize_histogram(
        create_df(spark, "name string, value double, weight bigint", rows), ["name"]
    )
    assert_same_rows(
        summary, [("even", 4, 4.0, 2.5), ("odd", 3, 5.0, 7.0), ("one", 1, 5.0, 5.0)]
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 1200)
    chains = [nodes[:1000], nodes[1000:1198], nodes[1198:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5000, 5000)
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "node int, other int", edges)), expected
    )


def generate_clustered_points(seed: int, centres: list[tuple]) -> np.ndarray:
    """Generate coordinates around each centre, from metres to tens of kilometres away."""
    rng = np.random.default_rng(seed)
    coords = np.concatenate(
        [
            rng.normal(centre, stddev, (60, 2))
            for centre in centres
            for stddev in (1e-4, 0.01, 0.3)
        ]
    )
    return np.column_stack(
        [coords[:, 0].clip(-90, 90), (coords[:, 1] + 180) % 360 - 180]
    )


def haversine_metres(coords_a: np.ndarray, coords_b: np.ndarray) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(coords_a).T[:, :, None],
        np.radians(coords_b).T[:, None],
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return np.rint(2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1)))).astype(int)


POINTS = generate_clustered_points(1, [(0, 180), (89.99, 0), (48, 11)])
QUERY_POINTS = generate_clustered_points(
    2, [(0, -179.9), (89.8, 170), (48.2248, 11), (-48, -169)]
)


@pytest.fixture
def searches(spark):
    rows = [
        (search_id, *coords) for search_id, coords in enumerate(QUERY_POINTS.tolist())
    ]
    return create_df(spark, "search int, latitude double, longitude double", rows)


@pytest.fixture
def points(spark):
    rows = [(point_id, *coords) for point_id, coords in enumerate(POINTS.tolist())]
    return create_df(spark, "value int, lat double, lon double", rows)


@pytest.mark.parametrize("radius", [None, 25_000])
def test_nearest_point_join_in_dense_clusters(searches, points, radius):
    expected = [
        (
            (search_id, int(distances.argmin()), int(distances.min()))
            if distances.min() <= (radius or np.inf)
            else (search_id, None, None)
        )
        for search_id, distances in enumerate(haversine_metres(QUERY_POINTS, POINTS))
    ]
    actual = spatial.join_nearest_point(searches, points, [], F.col("value"), radius)
    assert_same_rows(actual.select("search", "value", "distance_m"), expected)


def test_aggregate_within_radius_handles_partially_covered_clusters(searches, points):
    neighbour_ids = [
        np.flatnonzero(distances <= 25_000).tolist()
        for distances in haversine_metres(QUERY_POINTS, POINTS)
    ]
    expected = [
        (n, len(ids), sum(ids) if ids else None, max(ids, default=None))
        for n, ids in enumerate(neighbour_ids)
    ]
    assert_same_rows(
        spatial.aggregate_within_radius(searches, points, 25_000), expected
    )


def test_flatten_is_noop_when_struct_is_missing(spark):
    flat = create_df(spark, "value double", [(1.0,)])
    nested = create_df(spark, "current struct<pm2_5: double>", [({"pm2_5": 1},)])
    assert flatten_if_present(flat, "current", {"pm2_5": "value"}) is flat
    assert_same_rows(flatten_if_present(nested, "current", {"pm2_5": "value"}), flat)
