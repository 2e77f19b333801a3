"""Readers for the raw layer, which stores individual payloads and files containing one JSON array each.

Both are parsed into *items*: one row per payload with `path`, `ds`, `item_index`, the parsed `item`, and a
`fault` that is null for JSON objects. A file with no elements produces one row with `item_index` -1.
"""

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import LANDED_RESPONSES, Feed
from hazecast.functions.locations import lake_path_parts
from hazecast.functions.payloads import is_object, parse_json_array, parse_json_value
from hazecast.session import allow_duplicate_json_keys
from hazecast.sources.lake import FILE_PATTERNS, Lake, run_dates

_ARRAY_FILES = "*.json"


def filter_feed_files(listing: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter a file listing (`path`, `content`) to the raw files of `feeds`, and add `feed` and `ds`."""
    feed_name_exprs = [
        F.when(F.col("path").startswith(f"{feed.raw.folder}/"), feed.name)
        for feed in feeds
    ]
    tagged_df = listing.withColumns(
        {"feed": F.coalesce(*feed_name_exprs), "ds": lake_path_parts("path")["ds"]}
    )
    in_feed_folder = F.lit(False)
    for feed in feeds:
        in_feed_folder |= F.col("path").startswith(f"{feed.raw.folder}/")
    return tagged_df.where(in_feed_folder & F.col("ds").isNotNull())


def parse_array_files(array_files: DataFrame) -> DataFrame:
    """Parse `content` into an `items` column, which is null unless `content` is a well-formed JSON array."""
    allow_duplicate_json_keys(array_files.sparkSession)
    return array_files.withColumn("items", parse_json_array("content"))


def explode_items(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into items. `content` is kept only for malformed files and non-object elements."""
    is_malformed = F.col("items").isNull()
    items = (
        parsed_files.withColumns(
            {
                "unreadable": is_malformed,
                "content": F.when(is_malformed, F.col("content")),
            }
        )
        .select("*", F.posexplode_outer("items").alias("item_index", "item"))
        .withColumn(
            "fault",
            F.when(F.col("unreadable"), "unreadable")
            .when(F.col("item_index").isNull(), "empty")
            .when(~is_object("item"), "not_object"),
        )
    )
    return items.drop("items", "unreadable").withColumns(
        {
            "item_index": F.coalesce("item_index", F.lit(-1)),
            "content": F.when(
                F.col("fault") == "not_object", F.to_json("item")
            ).otherwise(F.col("content")),
        }
    )


def parse_listing_items(listing: DataFrame, *feeds: Feed) -> DataFrame:
    """Parse the raw files of `feeds` into items, from a batch or streaming file listing (`path`, `content`)."""
    return explode_items(parse_array_files(filter_feed_files(listing, *feeds)))


def _read_streamed_payloads(lake: Lake, feed: Feed) -> DataFrame:
    return lake.streamed(LANDED_RESPONSES).where(F.col("feed") == feed.name)


def list_raw_days(lake: Lake, feed: Feed) -> set[date]:
    """Return the run dates present in the raw layer for a feed."""
    streamed_days = (
        run_dates(_read_streamed_payloads(lake, feed))
        if lake.has(LANDED_RESPONSES)
        else []
    )
    return {
        *lake.table(feed.raw).days(),
        *lake.table(feed.imported).days(),
        *streamed_days,
    }


def read_raw_texts(
    lake: Lake, feed: Feed, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Read a feed's array files and individual payloads for `days`, as `ds`, `fetched_at`, `path` and `content`.

    Array files come from the date partition or from imports. Individual payloads are landed by the daily
    job or the streaming job. If the fetch time wasn't recorded, it falls back to the file modification time.
    """

    def scan_raw_files(**options: str) -> DataFrame:
        df = lake.table(feed.raw).scan(days, **options)
        return df.select("ds", "stored_at", "source_file", "payload").toDF(
            *feed.imported.schema.names
        )

    array_files = scan_raw_files(pathGlobFilter=_ARRAY_FILES, wholetext="true")
    payloads = scan_raw_files()
    if lake.has(feed.imported):
        array_files = array_files.union(lake.table(feed.imported).read(days))
    if lake.has(LANDED_RESPONSES):
        streamed = _read_streamed_payloads(lake, feed).where(
            F.col("ds").isin(list(days))
        )
        payloads = payloads.union(
            streamed.select(
                "ds", "fetched_at", F.lit(lake.path(LANDED_RESPONSES)), "payload"
            )
        )
    return array_files, payloads


def stored_items(lake: Lake, feed: Feed, days: Sequence[date]) -> DataFrame:
    """Read and parse a feed's raw items for `days`. `item_index` is null for individual payloads."""
    array_files, payloads = read_raw_texts(lake, feed, days)
    payloads = payloads.withColumn("item", parse_json_value("content"))
    fault = F.when(F.col("item").isNull(), "unreadable").when(
        ~is_object("item"), "not_object"
    )
    payloads = payloads.withColumns(
        {"fault": fault, "content": F.when(fault.isNotNull(), F.col("content"))}
    )
    return explode_items(parse_array_files(array_files)).unionByName(
        payloads, allowMissingColumns=True
    )


def read_payloads_with_inferred_schema(lake: Lake, feed: Feed, day: date) -> DataFrame:
    """Read one day's payloads with all their fields, for exploration. Schema inference scans the data twice."""
    table = lake.table(feed.raw)
    folders = [f"{table.path}/{name}" for name in table.folders([day])]
    dfs = [
        lake.spark.read.json(
            folders, pathGlobFilter=pattern, multiLine=pattern == _ARRAY_FILES
        )
        for pattern in (_ARRAY_FILES, FILE_PATTERNS["text"])
        if not table.scan([day], pathGlobFilter=pattern).isEmpty()
    ]
    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return functools.reduce(
        union_by_name, dfs, lake.spark.range(0).select()
    ).withColumn("ds", F.lit(day))
