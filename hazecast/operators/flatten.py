"""Flatten nested payloads into readings. Columns outside the nested block pass through."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.catalog import AIR, WEATHER, WEATHER_FACTORS, Feed
from hazecast.functions.payloads import (
    decode_json_payload,
    is_object,
    json_number,
    json_string,
    get_member,
)
from hazecast.functions.times import parse_local_time, parse_observation_time

# Maps each field of a feed's nested block to its output column.
AIR_COLUMNS = {"pm2_5": "value", "pm10": "pm10", "time": "air_time"}
WEATHER_COLUMNS = {
    **{factor: factor for factor in WEATHER_FACTORS},
    "time": "weather_time",
}


def flatten_if_present(
    df: DataFrame, struct_column: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Flatten `struct_column` using `column_mapping`. Return `df` unchanged if it has no such struct."""
    data_type = (
        df.schema[struct_column].dataType if struct_column in df.columns else None
    )
    if not isinstance(data_type, StructType):
        return df
    flat_columns = {
        column: F.col(struct_column)[name]
        for name, column in column_mapping.items()
        if name in data_type.names
    }
    return df.withColumns(flat_columns).drop(struct_column)


def normalize_times_utc(df: DataFrame, zone: str = "Z", **columns: str) -> DataFrame:
    """Parse strings into timestamps, given as `new_column="source_column"`. Strings without an offset use `zone`."""
    return df.withColumns(
        {name: parse_observation_time(source, zone) for name, source in columns.items()}
    )


def flatten_air_quality(payloads: DataFrame) -> DataFrame:
    """Extract `value` (PM2.5), `pm10` and `air_time`, and parse `air_time` into `timestamp_utc`."""
    return normalize_times_utc(
        flatten_if_present(payloads, AIR.block, AIR_COLUMNS), timestamp_utc="air_time"
    )


def flatten_weather(payloads: DataFrame) -> DataFrame:
    """Extract the weather measures and `weather_time`, which remains a string."""
    return flatten_if_present(payloads, WEATHER.block, WEATHER_COLUMNS)


def flatten_items(items: DataFrame, feed: Feed) -> DataFrame:
    """Decode the parsed JSON `item` column with the feed's schema and replace it with flat columns."""
    payloads = items.select("*", *decode_json_payload("item", feed.payload)).drop(
        "item"
    )
    return (
        flatten_air_quality(payloads)
        if feed.block == AIR.block
        else flatten_weather(payloads)
    )


def flatten_by_file_layout(parsed_files: DataFrame) -> DataFrame:
    """Extract readings from nested or flat air files. A file is treated as nested if any item is nested."""
    is_nested = F.exists(
        "items", lambda item: get_member(item, f"$.{AIR.block}").isNotNull()
    )
    items = parsed_files.withColumn("flattened", is_nested).select(
        "path",
        "ds",
        "flattened",
        F.posexplode_outer("items").alias("item_index", "item"),
    )

    def extract_measure(name: str):
        column = AIR_COLUMNS[name]
        nested_value = json_number("item", f"$.{AIR.block}.{name}")
        flat_value = json_number("item", f"$.{column}")
        return (
            F.when(F.col("flattened"), nested_value).otherwise(flat_value).alias(column)
        )

    city = json_string("item", "$.city_name").alias("city_name")
    return items.where(is_object("item")).select(
        "path",
        "item_index",
        "ds",
        "flattened",
        city,
        *map(extract_measure, AIR.measures),
    )


def flatten_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode to one row per entry of `hourly.time`, with `item_index`, `valid_utc` and that hour's measures.

    Measure arrays shorter than `hourly.time` are padded with nulls, and longer ones are truncated.
    """
    measure_arrays = [
        F.coalesce(
            F.slice(f"hourly.{name}", 1, F.array_size("hourly.time")), F.array()
        ).alias(name)
        for name in WEATHER_FACTORS
    ]
    hours = F.arrays_zip(F.col("hourly.time").alias("time"), *measure_arrays)
    exploded = forecasts.select("*", F.posexplode(hours).alias("item_index", "hour"))
    flat_columns = {
        "valid_utc": parse_local_time("hour.time", "utc_offset_seconds"),
        **{name: F.col("hour")[name] for name in WEATHER_FACTORS},
    }
    return exploded.withColumns(flat_columns).drop(
        "hourly", "hour", "utc_offset_seconds"
    )
