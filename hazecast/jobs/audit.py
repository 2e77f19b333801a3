"""Run data quality checks on the lake's raw layer, regardless of which job ingested the data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast import files
from hazecast.catalog import FEEDS, Dataset, Feed
from hazecast.quality import raw_layer
from hazecast.sources.lake import DailyTable, Lake
from hazecast.sources.raw import stored_items, read_raw_texts

log = logging.getLogger(__name__)

# Covers JSON array files and the line-delimited payload files written by ingestion.
_RAW_EXTENSIONS = ("json", "jsonl", "txt")


def _list_file_sizes(lake: Lake, feed: Feed, days: Sequence[date]) -> DataFrame:
    """List a feed's raw file sizes for all dates without opening the files. Paths use the default dataset folder."""
    fs, hadoop_path = files.resolve_hadoop_path(lake.spark, lake.path(feed.raw))
    folders = [lake.path(feed.raw)] if fs.exists(hadoop_path) else []
    listing = lake.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    subpath = F.substr("path", F.lit(len(fs.makeQualified(hadoop_path).toString()) + 1))
    return listing.select(
        F.concat(F.lit(feed.raw.folder), subpath).alias("path"),
        F.col("length").alias("size_bytes"),
    )


def _read_json_arrays(lake: Lake, feed: Feed, days: Sequence[date]) -> DataFrame:
    json_arrays, json_lines = read_raw_texts(lake, feed, days)
    return json_arrays.union(
        json_lines.withColumn("content", F.concat(F.lit("["), "content", F.lit("]")))
    )


_CHECKS = {
    "inventory": (
        _list_file_sizes,
        lambda file_sizes: raw_layer.describe_paths(file_sizes, _RAW_EXTENSIONS),
    ),
    "faults": (stored_items, raw_layer.item_faults),
    "schema_drift": (_read_json_arrays, raw_layer.member_drift),
}


def audit_raw_layer(lake: Lake, days: Sequence[date]) -> dict[str, DailyTable]:
    """Write the raw file inventory, plus fault and schema drift reports for `days`, to the `max(days)` partition.

    In the reports, `raw_ds` is the run date of the audited data.
    """
    tables = {}
    for name, (read, check) in _CHECKS.items():
        air, weather = (
            read(lake, feed, days).withColumn("feed", F.lit(feed.name))
            for feed in FEEDS
        )
        report = (
            check(air.unionByName(weather))
            .withColumnRenamed("ds", "raw_ds")
            .withColumn("ds", F.lit(max(days)))
        )
        tables[name] = table = lake.table(
            Dataset("serving", "quality", name, report.schema)
        )
        log.info(
            "Stored %d rows in %s.", table.replace(report, [max(days)]), table.path
        )
    return tables
