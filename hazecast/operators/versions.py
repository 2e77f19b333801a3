"""Deduplicate rows and select the latest version of each record.

These use aggregations rather than windows: partial aggregation reduces each task's rows before the
shuffle, so a key with millions of versions does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(rows: DataFrame, *id_columns: str) -> DataFrame:
    """Keep one row per id, assuming rows with the same id are identical. Select the needed columns first."""
    # Also grouping by the string columns leaves only fixed-width values, which avoids a sort-based aggregation.
    string_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in id_columns
    ]
    return rows.dropDuplicates([*id_columns, *string_columns])


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest `order_by` values for each key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*rows.columns)


def deduplicate_scored_rows(scored: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring `row_id` and `written_at`. Keep the smallest `row_id` and count the `copies`."""
    content_columns = [
        name
        for name in scored.columns
        if name not in ("row_id", "written_at", "copies")
    ]
    copies = F.col("copies") if "copies" in scored.columns else F.lit(1)
    return scored.groupBy(*content_columns).agg(
        F.min("row_id").alias("row_id"),
        F.min_by("written_at", "row_id").alias("written_at"),
        F.sum(copies).alias("copies"),
    )
