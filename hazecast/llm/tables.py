"""Utilities for reading the corpus, checkpointing intermediate results, and joining them back to documents."""

import functools
import itertools
import operator
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast import files
from hazecast.llm.batches import text_or_empty
from hazecast.session import estimated_bytes
from hazecast.workspace import new_scratch_path, scratch_folder

Store = Callable[[DataFrame], DataFrame]

# Rows with the same key are duplicates of one document. A null id is replaced by the maximum long value.
ROW_KEY = ("doc_id", "text_hash")
NULL_ID_SENTINEL = 2**63 - 1

# Spark config applied while writing a checkpoint. Values already set on the session take precedence.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SMALL_SPLIT_BYTES = 2**22


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it is too small to use all cores. Otherwise return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * _SMALL_SPLIT_BYTES
        else df
    )


def _write_checkpoint(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    unset_keys = [key for key in _CHECKPOINT_CONF if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _CHECKPOINT_CONF[key])
        df.write.parquet(path, compression="zstd")
    finally:
        for key in unset_keys:
            conf.unset(key)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so that the data survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a job only needs enough disk for its largest step.
    """
    return _write_checkpoint(df, new_scratch_path(df.sparkSession, "table"))


def write_if_absent(
    spark: SparkSession, output_dir: str, compute: Callable[[], DataFrame]
) -> str:
    """Compute and write a table under `output_dir` unless a previous run completed it, and return its path.

    Each attempt writes to its own subdirectory, so partial output is never read or deleted.
    """
    existing_attempts = files.list_names(spark, output_dir)
    for attempt in map("attempt-{}".format, itertools.count()):
        path = f"{output_dir}/{attempt}"
        if attempt not in existing_attempts:
            _write_checkpoint(compute(), path)
            return path
        if "_SUCCESS" in files.list_names(spark, path):
            return path


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as scratch_dir:
        table_ids = itertools.count()
        yield lambda df: _write_checkpoint(df, f"{scratch_dir}/{next(table_ids)}")


def row_key(docs: DataFrame) -> list[Column]:
    """Return the column expressions that compute `ROW_KEY` for `docs`."""
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID_SENTINEL)),
        F.hash(text_or_empty(docs["text"])),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` and `text` columns, with nulls filled in."""
    return docs.select(*row_key(docs), text_or_empty()).toDF(*ROW_KEY, "text")


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to their stored results on `ROW_KEY`. Column names may be ambiguous; qualify them by DataFrame."""
    conditions = [
        key_expr == results[name] for name, key_expr in zip(ROW_KEY, row_key(docs))
    ]
    return docs.join(results, functools.reduce(operator.and_, conditions), how)


def passthrough_columns(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of `df` whose lowercased names are not in `excluded`, quoted to allow special characters."""
    return [
        df[f"`{name.replace('`', '``')}`"]
        for name in df.columns
        if name.lower() not in excluded
    ]


def restore_doc_id(doc_id: Column) -> Column:
    """Restore the original document id from a row key, mapping `NULL_ID_SENTINEL` back to null."""
    return F.when(doc_id != NULL_ID_SENTINEL, doc_id)
