"""Flatten raw JSON into typed tables in the formatted layer."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import FORECASTS, Feed
from hazecast.operators.flatten import flatten_forecasts, flatten_items
from hazecast.sources.lake import Lake
from hazecast.sources.raw import parse_listing_items, stored_items
from hazecast.workspace import cached

log = logging.getLogger(__name__)


class FormatReport(NamedTuple):
    formatted: int
    rejected: int


def format_feed(
    lake: Lake, feed: Feed, days: Sequence[date], listing: DataFrame | None = None
) -> FormatReport:
    """Overwrite a feed's formatted partitions for `days` with one row per raw payload.

    Payloads are read from the lake's raw layer, or from `listing` (raw files with `path` and `content`
    columns) if provided. Malformed files and non-object elements go to the feed's quarantine table.
    """
    items = (
        stored_items(lake, feed, days)
        if listing is None
        else parse_listing_items(listing, feed)
    )
    required_columns = dict.fromkeys(
        feed.formatted.schema.names + feed.rejected.schema.names
    )
    with cached(
        flatten_items(items.where(F.col("ds").isin(list(days))), feed).select(
            *required_columns
        )
    ) as flattened:
        formatted = lake.table(feed.formatted).replace(
            flattened.where(F.col("fault").isNull()), days
        )
        rejected = lake.table(feed.rejected).replace(
            flattened.where(F.col("fault") != "empty"), days
        )
    log.info(
        "Formatted %d %s rows; %d rejects are in %s.",
        formatted,
        feed.name,
        rejected,
        lake.path(feed.rejected),
    )
    return FormatReport(formatted, rejected)


def format_forecasts(
    lake: Lake, forecasts: DataFrame, days: Sequence[date] | None = None
) -> int:
    """Deduplicate forecasts by `forecast_id` and write one row per forecast hour."""
    return lake.table(FORECASTS).replace(
        flatten_forecasts(forecasts.dropDuplicates(["forecast_id"])), days
    )
