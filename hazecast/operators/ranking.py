"""Exact ranks, running totals and medians for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName
from hazecast.operators.skew import MAX_HOT_KEYS, find_hot_keys, lookup_join
from hazecast.workspace import materialize

_SLICE = "_slice"


def running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **weights: ColumnOrName
) -> DataFrame:
    """Add the cumulative sum of each weight, including the current row, per group and sorted by `order_by`.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned evenly,
    summed within each partition, and offset by the group's totals from preceding partitions.
    The partitions are materialized first because their bounds are sampled and must not be recomputed.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    partition_keys = [*group_by, _SLICE]

    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    preceding = (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.struct(
        F.struct(*group_by).alias("_group"),
        *(F.sum(name).over(preceding).alias(name) for name in weights),
    )
    offsets = subtotals.select(
        _SLICE, F.when(F.count("*").over(preceding) > 0, offset).alias("_carry")
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets = F.broadcast(offsets.where(F.col("_carry").isNotNull()))
    group_offset = F.when(
        F.col("_carry._group") == F.struct(*group_by), F.col("_carry")
    )

    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(weight).over(window) + F.coalesce(group_offset[name], F.lit(0))
        for name, weight in weights.items()
    }
    return (
        partitioned.join(offsets, _SLICE, "left")
        .withColumns(totals)
        .select(*rows.columns, *weights)
    )


def running_totals_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **weights: ColumnOrName
) -> DataFrame:
    """Add running totals to skewed data, using `running_totals` for hot keys and a plain window for the rest."""
    hot_keys = find_hot_keys(keys, rows) if keys else None
    if hot_keys is None or len(hot_keys.left_splits) == MAX_HOT_KEYS:
        return running_totals(rows, keys, order_by, **weights)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {name: F.sum(weight).over(window) for name, weight in weights.items()}
    unskewed = rows.where(~hot_keys.is_hot()).withColumns(totals)
    return (
        unskewed.unionByName(
            running_totals(rows.where(hot_keys.is_hot()), keys, order_by, **weights)
        )
        if hot_keys.parts
        else unskewed
    )


def add_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Add the 1-based row number within each group as column `name`."""
    return running_totals(rows, group_by, order_by, **{name: F.lit(1)})


def summarize_histogram(
    histogram: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `total`, `mean_value` and the exact `median_value` per group from `value` and `weight`."""
    cumulative = running_totals(histogram, group_by, ["value"], reached="weight")
    totals = cumulative.groupBy(*group_by).agg(F.sum("weight").alias("total"))
    value = F.col("value")
    twice_cumulative_weight = 2 * F.col("reached")
    lower_median = F.min(F.when(twice_cumulative_weight >= F.col("total"), value))
    upper_median = F.min(F.when(twice_cumulative_weight > F.col("total"), value))
    return (
        lookup_join(cumulative, totals, group_by)
        .groupBy(*group_by, "total")
        .agg(
            (F.sum(value * F.col("weight")) / F.col("total")).alias("mean_value"),
            (lower_median / 2 + upper_median / 2).alias("median_value"),
            *aggregates,
        )
    )
