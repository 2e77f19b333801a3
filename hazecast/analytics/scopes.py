"""Aggregation of scored rows at three scopes: overall, per run date and per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_KEY = ("scope", "group_name")


def summarize_by_scope(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per `scope` (all, day or city) and `group_name` in a single scan, omitting empty groups."""
    scope = (
        F.when(F.grouping("ds") == 0, "day")
        .when(F.grouping("city_name") == 0, "city")
        .otherwise("all")
    )
    group_name = F.coalesce(F.col("ds").cast("string"), "city_name", F.lit("all"))
    grouped = df.groupingSets([[], ["ds"], ["city_name"]], "ds", "city_name")
    return grouped.agg(
        scope.alias("scope"), group_name.alias("group_name"), *agg_exprs
    ).drop("ds", "city_name")
