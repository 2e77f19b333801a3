"""Queries that run the daily job's stages, individually and end to end."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.analytics.scopes import SCOPE_KEY
from hazecast.catalog import (
    AIR,
    DAILY_FEATURES,
    FEEDS,
    FORECASTS,
    PREDICTIONS,
    WEATHER,
    WEATHER_FACTORS,
    Feed,
)
from hazecast.jobs.combine import combine_readings
from hazecast.jobs.daily import DailyJob, backfill
from hazecast.jobs.dashboards import OVERVIEW, refresh_dashboards
from hazecast.jobs.formatting import format_feed, format_forecasts
from hazecast.jobs.ingest import import_files, ingest_feed
from hazecast.jobs.readings import build_readings
from hazecast.operators.flatten import (
    AIR_COLUMNS,
    WEATHER_COLUMNS,
    flatten_by_file_layout,
    flatten_if_present,
)
from hazecast.operators.responses import describe_payloads
from hazecast.operators.serving import parse_documents
from hazecast.quality.layers import count_layer_rows
from hazecast.session import run_concurrently
from hazecast.sources.lake import Lake, run_dates
from hazecast.sources.raw import filter_feed_files, parse_array_files, list_raw_days
from hazecast.sources.search import BulkFiles
from hazecast.sources.tables import Tables
from hazecast.sources.web import build_requests


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily request list, with one URL per catalog site and feed."""
    return build_requests(Tables(spark, data_dir).read("sites"))


def _ingest(tables: Tables, feed: Feed) -> DataFrame:
    lake = Lake.temporary(tables.spark)
    responses = tables.read("feed_responses")
    ingest_feed(lake, feed, tables.read("sites"), responses, run_dates(responses))
    return describe_payloads(lake.table(feed.raw).read(), feed)


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each site's daily air-quality response into the raw layer and return the stored payloads."""
    return _ingest(Tables(spark, data_dir), AIR)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each site's daily weather response into the raw layer and return the stored payloads."""
    return _ingest(Tables(spark, data_dir), WEATHER)


def _format_feed(tables: Tables, feed: Feed) -> DataFrame:
    lake = Lake.temporary(tables.spark)
    listing = tables.read("raw_files")
    format_feed(lake, feed, run_dates(filter_feed_files(listing, feed)), listing)
    return lake.table(feed.formatted).read()


def format_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw air-quality files into a flat, typed table in the formatted layer."""
    return _format_feed(Tables(spark, data_dir), AIR)


def format_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw weather files into a flat table in the formatted layer."""
    return _format_feed(Tables(spark, data_dir), WEATHER)


def format_inferred_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read air files in either layout, flattening nested files and passing legacy flat files through."""
    return flatten_by_file_layout(
        parse_array_files(
            filter_feed_files(Tables(spark, data_dir).read("raw_files"), AIR)
        )
    )


def format_weather_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly forecast arrays as one row per hour, with local times converted to UTC."""
    lake = Lake.temporary(spark)
    format_forecasts(lake, Tables(spark, data_dir).read("raw_forecasts"))
    return lake.table(FORECASTS).read()


def combine_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's air and weather by city and store measured PM2.5 with that day's random forest prediction."""
    lake, (air, weather) = Lake.temporary(spark), Tables(spark, data_dir).feeds()
    combine_readings(lake, air, weather, run_dates(air))
    return lake.table(PREDICTIONS).read()


def backfill_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the formatted and combined layers for all days from the raw files, without polling."""
    lake = Lake.temporary(spark)
    backfill(lake, Tables(spark, data_dir).read("raw_files"))
    return (
        lake.table(PREDICTIONS)
        .read()
        .select("ds", "city_name", "value", "pm10", *DAILY_FEATURES, "prediction")
    )


def _build_replay_job(tables: Tables) -> tuple[DailyJob, list[date]]:
    """Return a daily job that replays recorded responses, and the run dates they cover."""
    lake = Lake.temporary(tables.spark)
    responses = tables.read("feed_responses")
    target = BulkFiles(tables.spark, f"{lake.root}/export")
    return DailyJob(
        lake, target, tables.read("sites"), lambda days: responses
    ), run_dates(responses)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job for every recorded day and return the exported documents."""
    job, days = _build_replay_job(Tables(spark, data_dir))
    job.run(days)
    has_location = F.col("location").isNotNull().alias("has_location")
    return parse_documents(job.target.read()).select(
        "ds", "city_name", "value", *DAILY_FEATURES, has_location, "prediction"
    )


def dashboards_from_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, then join the map, correlation and accuracy tables built from its output."""
    job, days = _build_replay_job(Tables(spark, data_dir))
    job.run(days)
    tables = refresh_dashboards(job.lake, days, OVERVIEW)
    levels, correlations, accuracy = (
        table.read().drop("ds") for table in tables.values()
    )
    accuracy = accuracy.select(
        *SCOPE_KEY, F.col("row_count").alias("scored"), "bias", "mae", "rmse"
    )
    return (
        levels.join(correlations, list(SCOPE_KEY))
        .join(accuracy, list(SCOPE_KEY), "left")
        .fillna({"scored": 0})
    )


def readings_from_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load array files and recorded responses into the raw layer and return the readings built from it."""
    tables = Tables(spark, data_dir)
    job, days = _build_replay_job(tables)
    run_concurrently(
        spark,
        lambda feed: import_files(job.lake, feed, tables.read("raw_files")),
        FEEDS,
    )
    job.run(days, until="ingest")
    build_readings(
        job.lake,
        sorted(list_raw_days(job.lake, AIR) | list_raw_days(job.lake, WEATHER)),
    )

    def flatten_readings(feed: Feed, columns: dict[str, str]) -> DataFrame:
        df = flatten_if_present(
            job.lake.table(feed.readings).read(),
            feed.block,
            columns | {"time": "time_text"},
        )
        return df.withColumn("feed", F.lit(feed.name)).withColumnRenamed(
            f"{feed.name}_id", "reading_id"
        )

    readings = flatten_readings(AIR, AIR_COLUMNS).unionByName(
        flatten_readings(WEATHER, WEATHER_COLUMNS), allowMissingColumns=True
    )
    location_columns = ["city_name", "latitude", "longitude"]
    return readings.select(
        "feed",
        "reading_id",
        "ds",
        *location_columns,
        "time_text",
        "value",
        "pm10",
        *WEATHER_FACTORS,
    )


@dataclass(frozen=True)
class _InterruptedExport(BulkFiles):
    """An export target that simulates a failure after loading half of the days."""

    def load(self, documents: DataFrame, days: Sequence[date]) -> int:
        super().load(documents, days[: len(days) // 2])
        raise InterruptedError("The restart drill stops the export here.")


def daily_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop the job after formatting and mid-export, resume it, then count the rows per layer."""
    job, days = _build_replay_job(Tables(spark, data_dir))
    job.run(days, until="format")
    with suppress(InterruptedError):
        replace(job, target=_InterruptedExport(spark, job.target.folder)).run(days)
    job.run(days)
    return count_layer_rows(job.lake, job.target, days)
