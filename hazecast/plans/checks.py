"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.catalog import FEEDS
from hazecast.operators.pairs import count_trainable_rows
from hazecast.operators.responses import filter_failed_responses, classify_polls
from hazecast.quality import feeds, forecasts, raw_layer, sites
from hazecast.sources.lake import run_dates
from hazecast.sources.tables import Tables


def site_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the catalog before polling for invalid names and positions, and duplicate names that fan out joins."""
    return sites.check_catalog(Tables(spark, data_dir).read("sites"))


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a catalog city has no air data, including skipped runs."""
    tables = Tables(spark, data_dir)
    return sites.find_reporting_gaps(tables.read("sites"), tables.air())


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the coordinates in the air feed and those in the catalog."""
    tables = Tables(spark, data_dir)
    return sites.compute_position_drift(tables.read("sites"), tables.air())


def failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites excluded from each day's ingestion, with the failure reason."""
    tables = Tables(spark, data_dir)
    responses = tables.read("feed_responses")
    polls = classify_polls(tables.read("sites"), responses, FEEDS, run_dates(responses))
    return filter_failed_responses(polls).select(*schemas.FAILED_POLLS.names)


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file's dataset, run date and expected directory, and check it against the naming convention."""
    return raw_layer.build_file_inventory(Tables(spark, data_dir).read("raw_files"))


def raw_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed files and payloads in the raw layer."""
    return raw_layer.find_faults(Tables(spark, data_dir).read("raw_files"))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's payload fields and their JSON types, flagging new ones."""
    return raw_layer.schema_drift(Tables(spark, data_dir).read("raw_files"))


def normalize_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading times of both feeds in UTC, with their offset from the run date."""
    return feeds.reading_times(*Tables(spark, data_dir).feeds())


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per run date to detect outages and invalid values before training."""
    return feeds.profile_measures(*Tables(spark, data_dir).feeds())


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose pollution, temperature or wind stayed constant for days, suggesting a stuck sensor."""
    return feeds.find_stuck_measures(*Tables(spark, data_dir).feeds())


def weather_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors against observed weather, by factor and lead time."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_errors(tables.read("raw_forecasts"), tables.weather())


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities dropped by the daily join, flagging mismatches caused only by spelling."""
    return feeds.find_unmatched_cities(*Tables(spark, data_dir).feeds())


def training_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's joined and trainable row counts, and its outcome: `train`, `fallback` or `empty`."""
    return count_trainable_rows(*Tables(spark, data_dir).feeds())
