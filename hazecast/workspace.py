"""Scratch storage that survives executor loss.

Intermediate tables are written to a per-run directory under `spark.checkpoint.dir`.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazecast import files
from hazecast.session import set_active_session

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_NAME = f"hazecast-{uuid.uuid4().hex}"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hazecast-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{get_shared_dir(spark)}/{_RUN_NAME}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Write `df` to scratch storage, partitioned by `partition_columns`, and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner
    accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    # Caching under a different configuration than the DataFrame's session would cause cache misses.
    set_active_session(df.sparkSession)
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession, parent_dir: str | None = None) -> Iterator[str]:
    """Yield a unique temporary directory path under `parent_dir`, or in scratch storage by default.

    The directory is deleted if the block succeeds and kept for recovery if it fails.
    """
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_scratch_path(spark, "scratch")
    )
    yield path
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def cleanup_workspace(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that read from it."""
    file_system, hadoop_path = files.resolve_hadoop_path(
        spark, f"{get_shared_dir(spark)}/{_RUN_NAME}"
    )
    file_system.delete(hadoop_path, True)
