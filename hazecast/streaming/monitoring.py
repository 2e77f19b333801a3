"""Live health metrics for the air-quality and weather APIs, to detect outages before the daily job does."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.catalog import Dataset
from hazecast.functions.times import utc_date
from hazecast.operators.responses import failure_reason
from hazecast.operators.versions import keep_latest
from hazecast.schemas import BIGINT, DATE, STRING, TIMESTAMP, record
from hazecast.session import allow_duplicate_json_keys
from hazecast.sources.lake import Lake
from hazecast.sources.merged import MergedTable
from hazecast.streaming.sinks import LakeSink

# Maps each count column to its failure reason.
_FAILURES = {
    "timeouts": "timeout",
    "bad_statuses": "bad_status",
    "bad_bodies": "bad_body",
}

SERVICE_HEALTH = Dataset(
    "serving",
    "dashboards",
    "service_health",
    record(
        feed=STRING,
        hour_utc=TIMESTAMP,
        answers=BIGINT,
        **dict.fromkeys(_FAILURES, BIGINT),
        fetch_date=DATE
    ),
)


def service_health(lake: Lake) -> MergedTable:
    return MergedTable.of(lake, SERVICE_HEALTH, "fetch_date")


def track_service_health(sink: LakeSink, responses: DataFrame) -> list[StreamingQuery]:
    """Maintain response and failure counts per feed and fetch hour.

    With one row per feed and hour, the state is small enough to keep in Spark's state store indefinitely.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    failure_counts = [
        F.count_if(F.col("reason") == reason).alias(name)
        for name, reason in _FAILURES.items()
    ]
    hourly_counts = (
        responses.withColumn("reason", failure_reason())
        .groupBy("feed", F.window("fetched_at", "1 hour").start.alias("hour_utc"))
        .agg(F.count("*").alias("answers"), *failure_counts)
        .withColumn("fetch_date", utc_date("hour_utc"))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        service_health(sink.lake).merge(
            batch_df, lambda df: keep_latest(df, ["feed", "hour_utc"], ["answers"])
        )

    return [sink.apply(hourly_counts, SERVICE_HEALTH, upsert_batch, mode="update")]
