"""Streaming tables for the air feed: deduplicated payloads, latest reading per city, and 24-hour rolling levels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast import schemas
from hazecast.catalog import Dataset
from hazecast.functions.numbers import weighted_mean
from hazecast.functions.times import DAY, HOUR, to_micros, utc_date
from hazecast.operators.filters import filter_complete_cases, filter_valid_time
from hazecast.operators.versions import keep_latest
from hazecast.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, record
from hazecast.sources.change_log import ChangeLog
from hazecast.sources.lake import Lake
from hazecast.sources.merged import MergedTable
from hazecast.streaming.ledger import DeduplicationStore
from hazecast.streaming.sinks import LakeSink

_READING_SCHEMA = record(schemas.FORMATTED_AIR, air_id=BIGINT, fetched_at=TIMESTAMP)
PM25_READING_SCHEMA = record(
    air_id=BIGINT, city_name=STRING, timestamp_utc=TIMESTAMP, value=DOUBLE
)

UNIQUE_READINGS = Dataset(
    "formatted", "environment", "unique_air", record(_READING_SCHEMA, air_time=STRING)
)
LATEST_READINGS = Dataset("serving", "map", "latest_readings", _READING_SCHEMA)
ROLLING_LEVELS = Dataset(
    "serving",
    "map",
    "rolling_levels",
    record(
        city_name=STRING,
        window_start=TIMESTAMP,
        readings=BIGINT,
        mean_value=DOUBLE,
        max_value=DOUBLE,
        window_date=DATE,
    ),
)
_WINDOWED_READINGS_STATE = DeduplicationStore(
    "windowed_readings", PM25_READING_SCHEMA, ("air_id",), "timestamp_utc"
)


def filter_valid_readings(air: DataFrame) -> DataFrame:
    """Return readings with a city, a finite PM2.5 value and a valid timestamp."""
    return filter_valid_time(filter_complete_cases(air, ["value"]), "timestamp_utc")


def unique_readings(lake: Lake) -> MergedTable:
    return MergedTable.of(lake, UNIQUE_READINGS, "ds")


def deduplicate(sink: LakeSink, air: DataFrame) -> list[StreamingQuery]:
    """Deduplicate payloads by `air_id`, appending only the first occurrence."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        unique_readings(sink.lake).append_new(batch_df, "air_id")

    return [sink.apply(air, UNIQUE_READINGS, process_batch)]


def latest_readings(lake: Lake) -> ChangeLog:
    order_columns = ["timestamp_utc", "fetched_at", "air_id"]
    return ChangeLog(
        lake,
        LATEST_READINGS,
        lambda readings: keep_latest(readings, ["city_name"], order_columns),
    )


def track_latest_readings(sink: LakeSink, air: DataFrame) -> list[StreamingQuery]:
    """Maintain each city's latest reading by event time. A late arrival never overwrites a newer reading."""
    readings = filter_valid_readings(air).select(*_READING_SCHEMA.names)
    return [sink.apply(readings, LATEST_READINGS, latest_readings(sink.lake).add)]


def _merge_window_aggregates(levels: DataFrame) -> DataFrame:
    return levels.groupBy("city_name", "window_start", "window_date").agg(
        weighted_mean("mean_value", "readings").alias("mean_value"),
        F.max("max_value").alias("max_value"),
        F.sum("readings").alias("readings"),
    )


def rolling_levels(lake: Lake) -> ChangeLog:
    return ChangeLog(lake, ROLLING_LEVELS, _merge_window_aggregates, "window_date")


def track_rolling_levels(
    sink: LakeSink,
    air: DataFrame,
    window_duration: timedelta = DAY,
    slide_duration: timedelta = 6 * HOUR,
) -> list[StreamingQuery]:
    """Maintain per-city PM2.5 aggregates over sliding event-time windows aligned to midnight UTC.

    Each batch adds only partial aggregates (count, mean and max) of its new readings to the affected windows.
    """
    window = F.window(
        "timestamp_utc",
        f"{to_micros(window_duration)} microseconds",
        f"{to_micros(slide_duration)} microseconds",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = _WINDOWED_READINGS_STATE.unseen(
            sink.lake, batch_df, batch_id
        ).withColumn("window_start", window.start)
        initial_aggs = {
            "readings": F.lit(1),
            "mean_value": F.col("value"),
            "max_value": F.col("value"),
        }
        rolling_levels(sink.lake).add(
            new_readings.withColumns(
                {**initial_aggs, "window_date": utc_date("window_start")}
            ),
            batch_id,
        )

    return [
        sink.apply(
            filter_valid_readings(air).select(*PM25_READING_SCHEMA.names),
            ROLLING_LEVELS,
            process_batch,
        )
    ]
