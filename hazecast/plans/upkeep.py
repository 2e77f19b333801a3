"""Table maintenance queries: reruns, upserts, late-arriving readings and deduplication."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.times import utc_date
from hazecast.jobs import upkeep
from hazecast.sources.lake import Lake, run_dates
from hazecast.sources.tables import Tables

# The full history is loaded in at most this many batches of consecutive days.
LOAD_BATCHES = 3


def _split_into_batches(days: list[date]) -> list[list[date]]:
    batch_size = max(math.ceil(len(days) / LOAD_BATCHES), 1)
    return [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]


def rerun_replaces_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's first run, then its reruns, then an empty rerun that clears the earliest partition."""
    lake = Lake.temporary(spark)
    archive = Tables(spark, data_dir).read("scored_archive")
    first_runs, reruns = upkeep.split_first_runs(archive)
    upkeep.publish_runs(lake, first_runs)
    upkeep.publish_runs(lake, reruns)
    published = lake.table(upkeep.PUBLISHED_RUNS)
    published.clear(published.days()[:1])
    return published.read().select(
        "row_id",
        "ds",
        "written_at",
        "city_name",
        "value",
        "pm10",
        "timestamp_utc",
        "prediction",
    )


def search_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive in write order, keeping one document per city and run date."""
    lake = Lake.temporary(spark)
    archive = Tables(spark, data_dir).read("scored_archive")
    write_date = utc_date("written_at")
    for days in _split_into_batches(run_dates(archive.select(write_date.alias("ds")))):
        upkeep.upsert_documents(
            lake, archive.where(write_date.between(days[0], days[-1]))
        )
    documents = upkeep.city_documents(lake).read()
    return documents.select(
        "doc_id", "row_id", "ds", "city_name", "written_at", "value", "prediction"
    )


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches of run dates into a history table by reading date, keeping each reading's latest revision."""
    lake = Lake.temporary(spark)
    air = Tables(spark, data_dir).air()
    for days in _split_into_batches(run_dates(air)):
        upkeep.merge_readings(lake, air, days)
    history = upkeep.air_history(lake).read()
    return history.select(
        "air_id",
        "reading_date",
        "city_name",
        "latitude",
        "longitude",
        "timestamp_utc",
        "ds",
        "value",
        "pm10",
    )


def compact_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate rows that retries left in the combined layer."""
    lake = Lake.temporary(spark)
    upkeep.compact(lake, Tables(spark, data_dir).read("scored_archive"))
    return (
        lake.table(upkeep.COMPACTED)
        .read()
        .select("row_id", "ds", "city_name", "value", "prediction", "copies")
    )
