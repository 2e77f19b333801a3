"""Validate API responses and tag the successful ones with their site."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Feed
from hazecast.functions.payloads import (
    json_number,
    json_string,
    parse_json_value,
    set_member,
)
from hazecast.session import allow_duplicate_json_keys


def failure_reason() -> Column:
    """Return a response's failure reason based on its `status` and `body`, or null if it is valid."""
    return (
        F.when(F.col("status").isNull(), "timeout")
        .when(F.col("status") != 200, "bad_status")
        .when(parse_json_value("body", "struct<>").isNull(), "bad_body")
    )


def classify_polls(
    sites: DataFrame, responses: DataFrame, feeds: Sequence[Feed], days: Sequence[date]
) -> DataFrame:
    """Return the latest response per site, feed and day, with the `attempts` count and any failure `reason`.

    A poll fails if its latest response failed, even if an earlier one succeeded. Unlisted sites are ignored.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    feed_names = [feed.name for feed in feeds]
    poll_keys = ["ds", "feed", "site_id"]
    attempts = responses.where(
        F.col("feed").isin(feed_names) & F.col("ds").isin(list(days))
    ).select(
        *poll_keys,
        F.struct("status", "body").alias("answer"),
        F.struct("fetched_at", "response_id").alias("recency"),
    )
    expected_polls = (
        sites.select(
            "site_id", F.col("name").alias("city_name"), F.lit(True).alias("listed")
        )
        .withColumn("feed", F.explode(F.lit(feed_names)))
        .withColumn("ds", F.explode(F.lit(list(days)).cast("array<date>")))
    )
    # Aggregating the union avoids a join, and partial aggregation collapses a site's retries before the shuffle.
    polls = (
        attempts.unionByName(expected_polls, allowMissingColumns=True)
        .groupBy(*poll_keys)
        .agg(
            F.max("listed").alias("listed"),
            F.max("city_name").alias("city_name"),
            F.max_by("answer", "recency").alias("answer"),
            F.count("recency").alias("attempts"),
        )
        .where("listed")
        .select(*poll_keys, "city_name", "answer.*", "attempts")
    )
    return polls.withColumn(
        "reason",
        F.when(F.col("attempts") == 0, "not_polled").otherwise(failure_reason()),
    )


def filter_successful_responses(polls: DataFrame) -> DataFrame:
    """Keep the classified polls with status 200 and a JSON object body."""
    return polls.where(F.col("reason").isNull())


def filter_failed_responses(polls: DataFrame) -> DataFrame:
    return polls.where(F.col("reason").isNotNull())


def tag_payload_with_site(responses: DataFrame) -> DataFrame:
    """Add `payload`: the full `body` tagged with the catalog's `city_name`, which becomes the join key."""
    return responses.withColumn("payload", set_member("body", "city_name", "city_name"))


def describe_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return ingested payloads with their city, top-level JSON keys (`members`) and the feed's measures."""
    json_keys = F.array_sort(F.map_keys(F.col("item").try_cast("map<string,variant>")))
    return payloads.withColumn("item", F.try_parse_json("payload")).select(
        "ds",
        json_string("item", "$.city_name").alias("city_name"),
        F.array_join(json_keys, ",").alias("members"),
        *(
            json_number("item", f"$.{feed.block}.{name}").alias(name)
            for name in feed.measures
        ),
        "payload",
    )
