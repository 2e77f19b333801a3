"""Join live air and weather readings within an event-time tolerance.

A stream-stream join without a watermark would keep both feeds' full history in state and send all rows for a
hot city to one task. Instead, past readings are stored in the lake, partitioned by event date. Each micro-batch
reads only its own cities from nearby partitions and uses batch joins, which can split skewed keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.catalog import AIR, DAILY_FEATURES, WEATHER, Dataset
from hazecast.functions.times import HOUR, floor_time, to_micros, utc_date
from hazecast.operators.filters import filter_valid_city, filter_valid_time
from hazecast.operators.skew import pair_join
from hazecast.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, record
from hazecast.sources.change_log import ChangeLog
from hazecast.sources.lake import Lake
from hazecast.streaming.ledger import DeduplicationStore, days_within
from hazecast.streaming.sinks import LakeSink
from hazecast.workspace import cached

_MEASUREMENTS_SCHEMA = record(value=DOUBLE, temperature=DOUBLE, windspeed=DOUBLE)
_READING_SCHEMA = record(
    _MEASUREMENTS_SCHEMA,
    feed=STRING,
    reading_id=BIGINT,
    city_name=STRING,
    taken_at=TIMESTAMP,
)
_PAIR_SCHEMA = record(
    air_id=BIGINT,
    weather_id=BIGINT,
    city_name=STRING,
    timestamp_utc=TIMESTAMP,
    weather_utc=TIMESTAMP,
)

LIVE_PAIRS = Dataset(
    "combined",
    "analytics",
    "live_pairs",
    record(_PAIR_SCHEMA, _MEASUREMENTS_SCHEMA, reading_date=DATE),
)
_PAIRING_STATE = DeduplicationStore(
    "paired_readings", _READING_SCHEMA, ("feed", "reading_id"), "taken_at"
)


def live_pairs(lake: Lake) -> ChangeLog:
    return ChangeLog(lake, LIVE_PAIRS, partition="reading_date")


def _shift_timestamp(column: str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(column) + to_micros(offset))


def _join_within_tolerance(
    air_side: DataFrame, weather_side: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Range join on city and time bucket. Each weather reading's tolerance interval overlaps exactly two buckets."""
    bucket_size = 2 * tolerance
    air = air_side.where(F.col("feed") == AIR.name).select(
        F.col("reading_id").alias("air_id"),
        "city_name",
        F.col("taken_at").alias("timestamp_utc"),
        "value",
        floor_time("taken_at", bucket_size).alias("slot"),
    )
    buckets = [
        floor_time(_shift_timestamp("taken_at", offset), bucket_size)
        for offset in (-tolerance, tolerance)
    ]
    weather = weather_side.where(F.col("feed") == WEATHER.name).select(
        F.col("reading_id").alias("weather_id"),
        "city_name",
        F.col("taken_at").alias("weather_utc"),
        *DAILY_FEATURES,
        F.explode(F.array(*buckets)).alias("slot"),
    )
    time_diff = F.abs(F.unix_micros("timestamp_utc") - F.unix_micros("weather_utc"))
    pairs = pair_join(air, weather, ["city_name", "slot"]).where(
        time_diff <= to_micros(tolerance)
    )
    return pairs.withColumn("reading_date", utc_date("timestamp_utc"))


def pair_batch(
    lake: Lake, batch_df: DataFrame, batch_id: int, tolerance: timedelta
) -> None:
    """Store a batch's new readings and the pairs they produce. Idempotent on replay."""
    state = _PAIRING_STATE.read(
        lake, days_within(_PAIRING_STATE.record(lake, batch_df, batch_id), tolerance)
    )
    is_new = F.col("batch_id") == batch_id
    if batch_id == 0:
        live_pairs(lake).add(_join_within_tolerance(state, state, tolerance), batch_id)
        return
    with cached(
        state.join(
            state.where(is_new).select("city_name").distinct(), "city_name", "left_semi"
        )
    ) as candidates:
        new = candidates.where(is_new)
        old = candidates.where(~is_new)
        live_pairs(lake).add(
            _join_within_tolerance(new, candidates, tolerance).union(
                _join_within_tolerance(old, new, tolerance)
            ),
            batch_id,
        )


def pair_readings(
    sink: LakeSink, air: DataFrame, weather: DataFrame, tolerance: timedelta = HOUR
) -> list[StreamingQuery]:
    """Write each pair of same-city air and weather readings at most `tolerance` apart, once both have arrived."""

    def normalize_feed(
        readings: DataFrame,
        feed: str,
        id_column: str,
        time_column: str,
        *value_columns: str
    ) -> DataFrame:
        renamed = filter_valid_time(
            filter_valid_city(readings), time_column
        ).withColumnsRenamed({id_column: "reading_id", time_column: "taken_at"})
        return renamed.select(
            F.lit(feed).alias("feed"),
            "reading_id",
            "city_name",
            "taken_at",
            *value_columns,
        )

    all_readings = normalize_feed(
        air, AIR.name, "air_id", "timestamp_utc", "value"
    ).unionByName(
        normalize_feed(
            weather, WEATHER.name, "weather_id", "weather_utc", *DAILY_FEATURES
        ),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pair_batch(sink.lake, batch_df, batch_id, tolerance)

    return [sink.apply(all_readings, LIVE_PAIRS, process_batch)]
