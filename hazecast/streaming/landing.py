"""Streaming jobs that land API responses and format incoming raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.catalog import (
    AIR,
    FAILED_RESPONSES,
    LANDED_RESPONSES,
    LIVE_FORMATTED_AIR,
    LIVE_REJECTED_AIR,
)
from hazecast.operators.flatten import flatten_items
from hazecast.operators.responses import (
    failure_reason,
    filter_failed_responses,
    filter_successful_responses,
    tag_payload_with_site,
)
from hazecast.operators.skew import lookup_join
from hazecast.session import allow_duplicate_json_keys
from hazecast.sources.raw import parse_listing_items
from hazecast.streaming.sinks import LakeSink
from hazecast.workspace import cached


def land_responses(
    sink: LakeSink, responses: DataFrame, sites: DataFrame
) -> list[StreamingQuery]:
    """Append successful responses to the raw layer, tagged with the site's catalog name, and quarantine the rest."""
    allow_duplicate_json_keys(responses.sparkSession)
    site_lookup = sites.select(
        "site_id", F.col("name").alias("city_name"), F.lit(True).alias("listed")
    )
    reason = F.when(F.col("listed").isNull(), "unlisted").otherwise(failure_reason())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            lookup_join(batch_df, site_lookup, ["site_id"], "left").withColumn(
                "reason", reason
            )
        ) as classified:
            payloads = tag_payload_with_site(filter_successful_responses(classified))
            sink.append(payloads, LANDED_RESPONSES, batch_id, "feed", "ds")
            sink.append(
                filter_failed_responses(classified), FAILED_RESPONSES, batch_id, "ds"
            )

    return [sink.apply(responses, LANDED_RESPONSES, process_batch)]


def format_air_files(sink: LakeSink, listing: DataFrame) -> list[StreamingQuery]:
    """Append each raw air file's payloads to the run-date partition given by its path, even if it arrives late."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            sink.append(
                df.where(F.col("fault").isNull()), LIVE_FORMATTED_AIR, batch_id, "ds"
            )
            sink.append(
                df.where(F.col("fault") != "empty"), LIVE_REJECTED_AIR, batch_id, "ds"
            )

    return [
        sink.apply(
            flatten_items(parse_listing_items(listing, AIR), AIR),
            LIVE_FORMATTED_AIR,
            process_batch,
        )
    ]
