"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and it
detects skew by input bytes, not by join fan-out. These joins instead detect hot keys in a small
sample and salt each one over a grid: a left row is replicated across one grid row and a right row
across one grid column. Sampling only affects how work is distributed: every row is still joined.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.session import estimated_bytes

TASK_ROWS_SETTING = "spark.hazecast.skew.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Keys outside the top 256 each account for under 0.4% of the work and are not salted.
MAX_HOT_KEYS = 256
MAX_SPLITS = 8192

LEFT_SALT = "_salt_left"
RIGHT_SALT = "_salt_right"

# Low estimate of a stored row's size, used to skip sampling tables too small to contain a hot key.
_ROW_BYTES = 8


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets per hot key on each side of a join, indexed by key hash."""

    keys: Sequence[str]
    left_splits: dict[int, int] = field(default_factory=dict)
    right_splits: dict[int, int] = field(default_factory=dict)

    @property
    def parts(self) -> int:
        """The total number of salt combinations across all hot keys, or 0 if there are no hot keys."""
        all_splits = self.left_splits | self.right_splits
        return sum(
            self.left_splits.get(key, 1) * self.right_splits.get(key, 1)
            for key in all_splits
        )

    def is_hot(self) -> Column:
        return self._parts(self.left_splits | self.right_splits) > 1

    def salt(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both salted sides and the new join keys. Each matching pair of rows still joins exactly once."""
        grid = {LEFT_SALT: self.left_splits, RIGHT_SALT: self.right_splits}
        grid = {salt: splits for salt, splits in grid.items() if splits}
        return (
            self._salted(left, LEFT_SALT, grid),
            self._salted(right, RIGHT_SALT, grid),
            [*self.keys, *grid],
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        left, right, keys = self.salt(left, right)
        return left.join(right, keys, how).drop(LEFT_SALT, RIGHT_SALT)

    def join_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join two tables that may both be skewed."""
        left, right, keys = self.salt(left, right)
        if self.parts:
            # Small inputs can have a large fan-out. A fixed partition count stops AQE from coalescing by input size.
            spark = left.sparkSession
            num_partitions = max(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                2 * spark.sparkContext.defaultParallelism,
            )
            left = left.repartition(num_partitions, *keys)
            right = right.repartition(num_partitions, *keys)
        return left.join(right, keys).drop(LEFT_SALT, RIGHT_SALT)

    def _salted(
        self, df: DataFrame, own_salt: str, grid: dict[str, dict[int, int]]
    ) -> DataFrame:
        # The salt is deterministic so that a retried task sends each row to the same bucket. Hashing the
        # partition id along with the row's values distributes even exact duplicates across buckets.
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        for salt, splits in grid.items():
            num_buckets = self._parts(splits)
            all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
            df = df.withColumn(
                salt,
                (
                    F.pmod(row_hash, num_buckets).cast("int")
                    if salt == own_salt
                    else all_buckets
                ),
            )
        return df

    def _parts(self, splits: dict[int, int]) -> Column:
        if not splits:
            return F.lit(1)
        buckets_by_hash = F.expr(
            "map("
            + ", ".join(f"{key}L, {count}" for key, count in splits.items())
            + ")"
        )
        return F.coalesce(
            F.try_element_at(buckets_by_hash, F.xxhash64(*self.keys)), F.lit(1)
        )


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def split_hot_keys(keys: Sequence[str], key_counts: DataFrame) -> HotKeys:
    """Assign salt buckets to keys whose join output exceeds the target rows per task.

    `key_counts` holds each hashed `key` with its `left` and `right` row counts. Each grid cell gets
    about the same number of rows from both sides, which minimizes replication.
    """
    task_rows = rows_per_task(key_counts.sparkSession)
    output_rows = F.col("left").cast("double") * F.col("right")
    skewed = (
        key_counts.select("key", "left", "right")
        .where(output_rows > task_rows)
        .orderBy(output_rows.desc(), "key")
    )
    hot_keys = HotKeys(keys)
    for key, left_count, right_count in skewed.limit(MAX_HOT_KEYS).collect():
        num_buckets = min(math.ceil(left_count * right_count / task_rows), MAX_SPLITS)
        sides = [
            (right_count, hot_keys.right_splits),
            (left_count, hot_keys.left_splits),
        ]
        (smaller_count, smaller_splits), (larger_count, larger_splits) = sorted(
            sides, key=lambda side: side[0]
        )
        smaller_side_buckets = max(
            int(math.sqrt(num_buckets * smaller_count / larger_count)), 1
        )
        larger_splits[key] = math.ceil(num_buckets / smaller_side_buckets)
        if smaller_side_buckets > 1:
            smaller_splits[key] = smaller_side_buckets
    return hot_keys


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> HotKeys:
    """Estimate each key's join output from a sample, and split keys that exceed the target rows per task.

    Without `right`, each left row is assumed to have about one match, and a table that fits in one task
    is not sampled. The keys must have the same types on both sides.
    """
    task_rows = rows_per_task(left.sparkSession)
    if right is None and estimated_bytes(left) <= task_rows * _ROW_BYTES:
        return HotKeys(keys)
    # Sample about ten rows of the smallest hot key on each side.
    fraction = min(1.0, 10 / (task_rows if right is None else math.sqrt(task_rows)))

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        sampled = df.select(*keys).sample(fraction, seed=int(is_left))
        return sampled.select(
            F.xxhash64(*keys).alias("key"), F.lit(is_left).alias("on_left")
        )

    sampled_keys = (
        sample_keys(left, True)
        if right is None
        else sample_keys(left, True).union(sample_keys(right, False))
    )
    key_counts = sampled_keys.groupBy("key").agg(
        F.greatest(F.count_if("on_left") / fraction, F.lit(1.0)).alias("left"),
        F.greatest(F.count_if(~F.col("on_left")) / fraction, F.lit(1.0)).alias("right"),
    )
    return split_hot_keys(keys, key_counts)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join a possibly skewed `df` to a `lookup` table with few rows per key."""
    return find_hot_keys(keys, df).join(df, lookup, how)


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two tables that may both be skewed."""
    return find_hot_keys(keys, left, right).join_pairs(left, right)
