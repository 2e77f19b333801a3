"""Build the reading tables from the lake's raw layer for downstream joins, models and analytics."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from hazecast.catalog import AIR, FEEDS, Feed
from hazecast.functions.payloads import decode_json_payload
from hazecast.operators.ranking import add_row_number
from hazecast.session import run_concurrently
from hazecast.sources.lake import Lake
from hazecast.sources.raw import stored_items
from hazecast.sources.tables import Tables
from hazecast.workspace import cached

log = logging.getLogger(__name__)

_IDS_PER_DAY = 2**40


def _build_feed_readings(lake: Lake, feed: Feed, run_dates: Sequence[date]) -> int:
    decoded_df = (
        stored_items(lake, feed, run_dates)
        .select("*", *decode_json_payload("item", feed.payload))
        .drop("item")
    )
    id_column, *columns = feed.readings.schema.names
    with cached(decoded_df) as cached_df:
        valid_df = cached_df.where(F.col("fault").isNull()).select(*columns)
        # Use the source partition id as the last sort key, so duplicate payloads spread out instead of causing skew.
        valid_df = valid_df.withColumn("origin", F.spark_partition_id())
        numbered_df = add_row_number(
            valid_df, ["ds"], [*feed.payload.names, "fetched_at", "origin"], "place"
        )
        reading_id = F.unix_date("ds").cast("bigint") * _IDS_PER_DAY + F.col("place")
        stored_count = lake.table(feed.readings).replace(
            numbered_df.withColumn(id_column, reading_id), run_dates
        )
        rejected_count = lake.table(feed.rejected).replace(
            cached_df.where(F.col("fault") != "empty"), run_dates
        )
    log.info(
        "Stored %d %s readings; %d rejects are in %s.",
        stored_count,
        feed.name,
        rejected_count,
        lake.path(feed.rejected),
    )
    return stored_count


def build_readings(lake: Lake, run_dates: Sequence[date]) -> int:
    """Overwrite `run_dates` in both reading tables with one row per ingested or imported payload; return the row count.

    Unlike the formatted tables, these retain both feeds' coordinates and the rainfall. Each reading gets an id derived
    from its run date and its row number within that date, ordered by content. Ids are deterministic for the same raw
    data, but adding payloads renumbers that date. Unreadable files and non-object elements are quarantined.
    """
    return sum(
        run_concurrently(
            lake.spark, lambda feed: _build_feed_readings(lake, feed, run_dates), FEEDS
        )
    )


def reading_tables(lake: Lake) -> Tables:
    """Return the parent directory of both reading tables as a `Tables` source for the named queries."""
    return Tables(lake.spark, lake.path(AIR.readings).rpartition("/")[0])
