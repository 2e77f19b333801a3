"""Ingest API responses into the raw layer."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from hazecast.catalog import RESPONSES, Feed
from hazecast.operators.responses import (
    filter_failed_responses,
    filter_successful_responses,
    classify_polls,
    tag_payload_with_site,
)
from hazecast.sources.lake import Lake
from hazecast.sources.raw import filter_feed_files
from hazecast.sources.web import Poller
from hazecast.workspace import cached

log = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    landed: int
    failed: int


def record_poll(
    lake: Lake,
    sites_df: DataFrame,
    run_dates: Sequence[date],
    poller: Poller = Poller(),
) -> DataFrame:
    """Poll the live APIs, append to the responses table, and return all responses for the run date.

    The APIs only serve current values, so exactly one run date is required.
    """
    if len(run_dates) != 1:
        raise ValueError(
            "A live poll fills one run date. Rebuild past days from the raw layer instead."
        )
    responses_table = lake.table(RESPONSES)
    responses_table.append(poller.poll(sites_df, run_dates[0]))
    return responses_table.read(run_dates)


def ingest_feed(
    lake: Lake,
    feed: Feed,
    sites_df: DataFrame,
    responses_df: DataFrame,
    run_dates: Sequence[date],
) -> IngestReport:
    """Overwrite a feed's raw partitions for `run_dates` with each site's latest response.

    Payloads are stored in full, tagged with the site name, and written one per line so the files are splittable.
    Sites without a successful response are recorded in the feed's failed polls table and do not block other sites.
    """
    with cached(classify_polls(sites_df, responses_df, [feed], run_dates)) as polls_df:
        landed_count = lake.table(feed.raw).replace(
            tag_payload_with_site(filter_successful_responses(polls_df)), run_dates
        )
        failed_count = lake.table(feed.failed_polls).replace(
            filter_failed_responses(polls_df), run_dates
        )
    log.info(
        "Landed %d %s payloads; %d failures are in %s.",
        landed_count,
        feed.name,
        failed_count,
        lake.path(feed.failed_polls),
    )
    return IngestReport(landed_count, failed_count)


def import_files(lake: Lake, feed: Feed, listing_df: DataFrame) -> int:
    """Import a feed's array files from a listing into the raw layer, unparsed, and return the file count.

    Overwrites earlier imports for the same dates, which are stored alongside the ingested data. Packing
    the files into Parquet avoids the overhead of listing and opening millions of small files.
    """
    return lake.table(feed.imported).replace(
        filter_feed_files(listing_df, feed).withColumnRenamed(
            "written_at", "fetched_at"
        )
    )
