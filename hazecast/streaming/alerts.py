"""Sessionize high PM2.5 readings into per-city alerts.

Spark's session windows require a watermark and would drop late readings. Instead, the alerts table
serves as the state: each new reading becomes a zero-length span that is merged with the stored alerts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.catalog import Dataset
from hazecast.functions.times import floor_time, to_micros
from hazecast.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record
from hazecast.sources.change_log import ChangeLog
from hazecast.sources.lake import Lake
from hazecast.streaming.ledger import DeduplicationStore
from hazecast.streaming.readings import PM25_READING_SCHEMA, filter_valid_readings
from hazecast.streaming.sinks import LakeSink

MAX_ALERT_GAP = timedelta(hours=30)

_ALERT_SCHEMA = record(
    city_name=STRING,
    first_utc=TIMESTAMP,
    last_utc=TIMESTAMP,
    readings=BIGINT,
    peak_value=DOUBLE,
)
ALERTS = Dataset("serving", "map", "alerts", _ALERT_SCHEMA)
_HIGH_READINGS = DeduplicationStore(
    "high_readings", PM25_READING_SCHEMA, ("air_id",), "timestamp_utc"
)


def alert_table(lake: Lake, max_gap: timedelta = MAX_ALERT_GAP) -> ChangeLog:
    """Return the alerts table. `max_gap` must match the value the stream was started with."""
    return ChangeLog(lake, ALERTS, lambda spans: _merge_adjacent_spans(spans, max_gap))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    aggregated = spans.groupBy("city_name", group_key).agg(
        F.min("first_utc").alias("first_utc"),
        F.max("last_utc").alias("last_utc"),
        F.sum("readings").alias("readings"),
        F.max("peak_value").alias("peak_value"),
    )
    return aggregated.select(*_ALERT_SCHEMA.names)


def _merge_adjacent_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    # Pre-aggregate to reduce skew: spans starting in the same `max_gap`-wide bucket always belong to one alert.
    spans = _aggregate_spans(spans, floor_time("first_utc", max_gap))
    city_window = Window.partitionBy("city_name").orderBy("first_utc")
    prev_max_end = F.max(F.unix_micros("last_utc")).over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_alert = F.unix_micros("first_utc") - prev_max_end > to_micros(max_gap)
    sessionized = spans.withColumn("opens", is_new_alert).withColumn(
        "alert", F.count_if("opens").over(city_window)
    )
    return _aggregate_spans(sessionized, F.col("alert"))


def track_alerts(
    sink: LakeSink,
    air: DataFrame,
    threshold: float = 50.0,
    max_gap: timedelta = MAX_ALERT_GAP,
) -> list[StreamingQuery]:
    """Maintain one alert per session of readings above `threshold`, with gaps of at most `max_gap`."""
    high_readings = (
        filter_valid_readings(air)
        .where(F.col("value") > threshold)
        .select(*PM25_READING_SCHEMA.names)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = _HIGH_READINGS.unseen(sink.lake, batch_df, batch_id)
        spans = new_readings.select(
            "city_name", "timestamp_utc", "timestamp_utc", F.lit(1), "value"
        ).toDF(*_ALERT_SCHEMA.names)
        alert_table(sink.lake, max_gap).add(spans, batch_id)

    return [sink.apply(high_readings, ALERTS, process_batch)]
