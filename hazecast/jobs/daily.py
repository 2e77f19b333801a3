"""Run the end-to-end daily pipeline and backfill from the raw layer."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from hazecast import files
from hazecast.catalog import FEEDS, PREDICTIONS
from hazecast.jobs.combine import combine_days
from hazecast.jobs.export import export_documents
from hazecast.jobs.formatting import format_feed
from hazecast.jobs.ingest import ingest_feed
from hazecast.models.prediction import FOREST, Algorithm
from hazecast.session import run_concurrently
from hazecast.sources.lake import Lake, run_dates
from hazecast.sources.raw import filter_feed_files, list_raw_days
from hazecast.sources.search import SearchTarget

log = logging.getLogger(__name__)

STAGES = ("ingest", "format", "combine", "export")


def format_feeds(
    lake: Lake, days: Sequence[date], listing: DataFrame | None = None
) -> int:
    """Format both feeds concurrently and return the number of formatted rows."""
    reports = run_concurrently(
        lake.spark, lambda feed: format_feed(lake, feed, days, listing), FEEDS
    )
    return sum(report.formatted for report in reports)


@dataclass(frozen=True)
class DailyJob:
    """Pipeline that ingests and formats both feeds, predicts PM2.5 and exports search documents.

    `fetch_responses` returns live or recorded API responses for the given run dates. After a stage
    commits its output, a completion marker is written under `_runs/<run_id>/` for each date. Rerunning
    with the same `run_id` skips completed work; a new `run_id` reprocesses the dates. Every stage
    overwrites whole date partitions, which replaces any partial output from an interrupted run.
    """

    lake: Lake
    target: SearchTarget
    sites: DataFrame
    fetch_responses: Callable[[Sequence[date]], DataFrame]
    algorithm: Algorithm = FOREST
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def run(self, days: Sequence[date], until: str = STAGES[-1]) -> dict[str, int]:
        """Run pending stages up to and including `until`, and return the number of rows written per stage."""
        actions = {
            "ingest": self._ingest,
            "format": lambda dates: format_feeds(self.lake, dates),
            "combine": lambda dates: combine_days(self.lake, dates, self.algorithm),
            "export": lambda dates: export_documents(
                self.lake.table(PREDICTIONS).read(dates), self.target, dates
            ),
        }
        row_counts = {}
        for stage in STAGES[: STAGES.index(until) + 1]:
            if pending_days := sorted(set(days) - self.finished_days(stage)):
                log.info(
                    "Run %s: %s of %d day(s).", self.run_id, stage, len(pending_days)
                )
                row_counts[stage] = actions[stage](pending_days)
                for day in pending_days:
                    files.write_text(self.lake.spark, f"{self._marks(stage)}/{day}", "")
        return row_counts

    def finished_days(self, stage: str) -> set[date]:
        return {
            date.fromisoformat(name)
            for name in files.list_names(self.lake.spark, self._marks(stage))
        }

    def _marks(self, stage: str) -> str:
        return f"{self.lake.root}/_runs/{self.run_id}/{stage}"

    def _ingest(self, days: Sequence[date]) -> int:
        responses = self.fetch_responses(days)
        reports = run_concurrently(
            self.lake.spark,
            lambda feed: ingest_feed(self.lake, feed, self.sites, responses, days),
            FEEDS,
        )
        return sum(report.landed for report in reports)


def backfill(
    lake: Lake, listing: DataFrame | None = None, algorithm: Algorithm = FOREST
) -> list[date]:
    """Rebuild the formatted and combined layers for every day in the raw layer, leaving raw data unchanged.

    If provided, `listing` (raw files with `path` and `content` columns) is used instead of the lake's raw layer.
    """
    if listing is None:
        days = sorted({day for feed in FEEDS for day in list_raw_days(lake, feed)})
    else:
        days = run_dates(filter_feed_files(listing, *FEEDS))
    format_feeds(lake, days, listing)
    combine_days(lake, days, algorithm)
    return days
