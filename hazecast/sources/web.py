"""Poll the air-quality and weather APIs from Spark tasks."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.catalog import FEEDS, Feed
from hazecast.functions.locations import request_url
from hazecast.functions.numbers import is_finite
from hazecast.sources.http import HttpClient
from hazecast.workspace import materialize

_RESPONSE_SCHEMA = (
    "site_id bigint, feed string, fetched_at timestamp, status int, body string"
)


def build_requests(sites: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Build one request URL per feed and site, skipping sites without finite coordinates."""
    request_structs = [
        F.struct(
            F.lit(feed.name).alias("feed"), request_url(feed, "lat", "lon").alias("url")
        )
        for feed in feeds
    ]
    requests = sites.where(is_finite("lat", "lon")).select(
        "site_id", "name", F.inline(F.array(*request_structs))
    )
    return requests.select("site_id", "feed", F.col("name").alias("city_name"), "url")


@dataclass(frozen=True)
class Poller:
    """Polls every feed for every site, with at most `tasks` x `connections` concurrent requests.

    `tasks` defaults to one per cluster core.
    """

    feeds: Sequence[Feed] = FEEDS
    client: HttpClient = HttpClient(timeout_seconds=10.0, retries=2)
    tasks: int | None = None
    connections: int = 4

    def poll(self, sites: DataFrame, run_date: date) -> DataFrame:
        """Return one response row per request, including failures, tagged with `run_date`.

        The responses are materialized, so reusing the result never repeats the requests.
        """
        num_tasks = self.tasks or sites.sparkSession.sparkContext.defaultParallelism
        requests = (
            build_requests(sites, self.feeds)
            .drop("city_name")
            .repartition(num_tasks, "site_id")
        )
        responses = requests.mapInPandas(
            partial(_fetch_partition, self.client, self.connections), _RESPONSE_SCHEMA
        ).withColumns(
            {
                "response_id": F.xxhash64("site_id", "feed", "fetched_at"),
                "ds": F.lit(run_date),
            }
        )
        return materialize(responses.select(*schemas.FEED_RESPONSES.names))


def _fetch_partition(
    client: HttpClient, connections: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def fetch(url: str) -> tuple:
        return *client.send("GET", url), datetime.now(timezone.utc)

    with ThreadPoolExecutor(connections) as pool:
        for requests in batches:
            responses = pd.DataFrame(
                pool.map(fetch, requests["url"]),
                columns=["status", "body", "fetched_at"],
            )
            yield requests.drop(columns="url").join(
                responses.astype({"status": "Int32"})
            )
