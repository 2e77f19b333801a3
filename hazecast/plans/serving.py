"""Queries that prepare, validate and export the scored history for the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.jobs.export import export_documents
from hazecast.operators.serving import (
    apply_index_schema,
    find_mapping_rejects,
    parse_documents,
)
from hazecast.sources.lake import run_dates
from hazecast.sources.search import BulkFiles
from hazecast.sources.tables import Tables
from hazecast.workspace import new_scratch_path


def _flatten_location() -> list:
    return [
        F.col("location")[axis].alias(f"location_{axis}") for axis in ("lat", "lon")
    ]


def export_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every scored row to bulk-load files and return the parsed documents."""
    archive = Tables(spark, data_dir).read("scored_archive")
    target = BulkFiles(spark, new_scratch_path(spark, "export"))
    export_documents(archive, target, run_dates(archive))
    return parse_documents(target.read()).select(
        F.col("doc_id").cast("bigint").alias("row_id"),
        "ds",
        "city_name",
        "value",
        "pm10",
        "prediction",
        F.col("timestamp_utc").alias("timestamp_text"),
        *_flatten_location(),
        F.size(F.json_object_keys("document")).alias("member_count"),
        "document",
    )


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the scored history to the index mapping's types: floats, dates and a geo point."""
    typed = apply_index_schema(Tables(spark, data_dir).read("scored_archive"))
    return typed.select("row_id", *schemas.COMBINED.names, *_flatten_location())


def index_mapping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scored rows and fields that the index mapping would reject, before loading them."""
    rejects = find_mapping_rejects(Tables(spark, data_dir).read("scored_archive"))
    return rejects.select("row_id", "field_name", "ds", "city_name")
