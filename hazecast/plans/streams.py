"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.catalog import FAILED_RESPONSES, LANDED_RESPONSES, LIVE_FORMATTED_AIR
from hazecast.sources.lake import Lake
from hazecast.sources.tables import Tables, TableStreams
from hazecast.streaming import alerts, landing, monitoring, pairing, readings, scoring
from hazecast.streaming.sinks import LakeSink, await_queries


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses as they arrive, route failures to a dead-letter table and return each outcome."""
    sink = LakeSink(Lake.temporary(spark))
    responses = TableStreams(spark, data_dir).read("feed_responses")
    await_queries(
        landing.land_responses(sink, responses, Tables(spark, data_dir).read("sites"))
    )
    response_columns = ["response_id", "ds", "feed", "site_id", "city_name"]
    landed = sink.lake.streamed(LANDED_RESPONSES).select(
        *response_columns, F.lit("landed").alias("outcome")
    )
    return landed.union(
        sink.lake.streamed(FAILED_RESPONSES).select(*response_columns, "reason")
    )


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of each service's responses, timeouts, rejected requests and malformed bodies."""
    sink = LakeSink(Lake.temporary(spark))
    await_queries(
        monitoring.track_service_health(
            sink, TableStreams(spark, data_dir).read("feed_responses")
        )
    )
    return monitoring.service_health(sink.lake).read().drop("fetch_date")


def stream_format_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw air file exactly once as it arrives, including late-arriving files."""
    sink = LakeSink(Lake.temporary(spark))
    await_queries(
        landing.format_air_files(sink, TableStreams(spark, data_dir).read("raw_files"))
    )
    formatted = sink.lake.streamed(LIVE_FORMATTED_AIR)
    return formatted.select(
        "path", "item_index", "ds", "city_name", "value", "pm10", "timestamp_utc"
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered air payloads into a table with one row per payload."""
    sink = LakeSink(Lake.temporary(spark))
    await_queries(readings.deduplicate(sink, TableStreams(spark, data_dir).air()))
    deduplicated = (
        readings.unique_readings(sink.lake)
        .read()
        .withColumnRenamed("air_time", "time_text")
    )
    return deduplicated.select(
        "air_id", "ds", "fetched_at", "city_name", "value", "pm10", "time_text"
    )


def stream_latest_city_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's latest PM2.5 reading for the live map."""
    sink = LakeSink(Lake.temporary(spark))
    await_queries(
        readings.track_latest_readings(sink, TableStreams(spark, data_dir).air())
    )
    latest = readings.latest_readings(sink.lake).read()
    return latest.select(
        "city_name", "air_id", "timestamp_utc", "latitude", "longitude", "value", "pm10"
    )


def stream_rolling_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's rolling 24-hour PM2.5 level, handling late and out-of-order readings."""
    sink = LakeSink(Lake.temporary(spark))
    await_queries(
        readings.track_rolling_levels(sink, TableStreams(spark, data_dir).air())
    )
    return readings.rolling_levels(sink.lake).read().drop("window_date")


def stream_pollution_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, extend and merge per-city alerts as high PM2.5 readings arrive."""
    sink = LakeSink(Lake.temporary(spark))
    await_queries(alerts.track_alerts(sink, TableStreams(spark, data_dir).air()))
    return alerts.alert_table(sink.lake).read()


def stream_join_air_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the air and weather streams on city, matching readings taken within an hour of each other."""
    sink = LakeSink(Lake.temporary(spark))
    await_queries(pairing.pair_readings(sink, *TableStreams(spark, data_dir).feeds()))
    return pairing.live_pairs(sink.lake).read().drop("reading_date")


def stream_score_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the history, then predict PM2.5 for each weather reading as it arrives."""
    sink = LakeSink(Lake.temporary(spark))
    scoring.train_live_model(sink.lake, *Tables(spark, data_dir).feeds())
    await_queries(scoring.score_weather(sink, TableStreams(spark, data_dir).weather()))
    return scoring.live_predictions(sink.lake).read()
