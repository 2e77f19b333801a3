"""Data-quality checks for raw layer files, given as a listing with `path` and `content` columns."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import FEEDS, Feed
from hazecast.functions.locations import lake_path, lake_path_parts
from hazecast.functions.payloads import is_object, json_number, json_string, get_member
from hazecast.functions.times import parse_observation_time
from hazecast.sources.raw import filter_feed_files, parse_listing_items
from hazecast.workspace import materialize

# Placeholder field path reported for a whole file whose nesting exceeds the parser's recursion limit.
TOO_DEEP = "(nested too deeply)"

# Integers are decoded as Decimal, which supports any number of digits.
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    Decimal: "integer",
    float: "fractional",
    str: "string",
    list: "array",
    dict: "object",
}


def build_file_inventory(listing: DataFrame) -> DataFrame:
    """Return each file's path components and size, and whether its path follows the naming convention."""
    return describe_paths(
        listing.withColumn("size_bytes", F.octet_length("content").cast("bigint")),
        ["json"],
    )


def describe_paths(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Return the `build_file_inventory` report from `path` and `size_bytes` columns, allowing any of `extensions`."""
    parts = lake_path_parts("path", extensions)
    return files.withColumns(parts).select(
        "path",
        F.col("ds").isNotNull().alias("conforms"),
        *parts,
        lake_path(*parts).alias("folder"),
        "size_bytes",
    )


def _payload_fault(feed: Feed) -> Column:
    block_path = f"$.{feed.block}"
    has_invalid_measure = F.lit(False)
    for name in feed.measures:
        value = get_member("item", f"{block_path}.{name}")
        is_present = value.isNotNull() & ~F.is_variant_null(value)
        has_invalid_measure |= (
            is_present & json_number("item", f"{block_path}.{name}").isNull()
        )
    return (
        F.when(json_string("item", "$.city_name").isNull(), "no_city")
        .when(~is_object("item", block_path), "no_block")
        .when(has_invalid_measure, "bad_measure")
        .when(parse_observation_time("time_text").isNull(), "bad_time")
    )


def find_faults(listing: DataFrame) -> DataFrame:
    """Return every invalid file and item with its first `fault`. File-level faults have `item_index` -1."""
    return item_faults(parse_listing_items(listing, *FEEDS))


def item_faults(items: DataFrame) -> DataFrame:
    """Return the `find_faults` report for raw items that have a `feed` column."""

    def dispatch_by_feed(build_expr) -> Column:
        return F.coalesce(
            *(F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in FEEDS)
        )

    items = items.withColumn(
        "time_text",
        dispatch_by_feed(lambda feed: json_string("item", f"$.{feed.block}.time")),
    )
    fault = F.explode(
        F.array_compact(F.array(F.coalesce("fault", dispatch_by_feed(_payload_fault))))
    )
    return items.select("path", "item_index", "feed", "ds", fault.alias("fault"))


def schema_drift(listing: DataFrame) -> DataFrame:
    """Count occurrences of each field and JSON type per feed and run date, flagging new combinations."""
    return member_drift(filter_feed_files(listing, *FEEDS))


def member_drift(json_arrays: DataFrame) -> DataFrame:
    """Return the `schema_drift` report for JSON arrays given as `feed`, `ds` and `content` columns."""
    field_key = ["feed", "field_path", "json_type"]
    counts = json_arrays.select("feed", "ds", "content").mapInPandas(
        _count_members,
        "feed string, ds date, field_path string, json_type string, occurrences bigint",
    )
    daily_counts = materialize(
        counts.groupBy("feed", "ds", "field_path", "json_type").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
    feed_starts = F.broadcast(
        daily_counts.groupBy("feed").agg(F.min("ds").alias("feed_start"))
    )
    is_first_seen = F.col("ds") == F.min("ds").over(Window.partitionBy(*field_key))
    flagged = daily_counts.join(feed_starts, "feed").withColumn(
        "is_new", is_first_seen & (F.col("ds") > F.col("feed_start"))
    )
    return flagged.drop("feed_start")


def _count_members(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count JSON fields per batch of files. Uses Python because no Spark expression traverses arbitrary nesting."""
    for batch in batches:
        rows = []
        for (feed, ds), contents in batch.groupby(["feed", "ds"])["content"]:
            counts = Counter(
                field for content in contents for field in _iter_members(content)
            )
            rows += [
                (feed, ds, path, _JSON_TYPES[value_type], count)
                for (path, value_type), count in counts.items()
            ]
        if rows:
            yield pd.DataFrame(
                rows, columns=["feed", "ds", "field_path", "json_type", "occurrences"]
            )


def _iter_members(content: str) -> Iterator[tuple[str, type]]:
    try:
        items = json.loads(
            content, parse_int=Decimal, parse_constant=_reject_json_constant
        )
    except ValueError:
        return
    except RecursionError:
        yield TOO_DEEP, list
        return
    stack = (
        [("", item) for item in items if type(item) is dict]
        if type(items) is list
        else []
    )
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            yield prefix + name, type(value)
            if type(value) is dict:
                stack.append((f"{prefix}{name}.", value))


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")
