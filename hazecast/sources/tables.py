"""Batch and streaming readers for a folder of input tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.operators.flatten import (
    flatten_air_quality,
    flatten_weather,
    normalize_times_utc,
)

TABLE_SCHEMAS = {
    "sites": schemas.SITES,
    "feed_responses": schemas.FEED_RESPONSES,
    "raw_files": schemas.RAW_FILES,
    "raw_air": schemas.RAW_AIR,
    "raw_weather": schemas.RAW_WEATHER,
    "raw_forecasts": schemas.RAW_FORECASTS,
    "forecast_history": schemas.RAW_FORECASTS,
    "scored_archive": schemas.SCORED_ARCHIVE,
}

BATCH_BYTES_SETTING = "spark.hazecast.stream.bytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30
# Spark skips files much older than the newest it has seen, but moved and restored files keep their modification times.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def air(self) -> DataFrame:
        """Return flattened air quality readings: `value` (PM2.5), `pm10` and `timestamp_utc`. Duplicates are kept."""
        return flatten_air_quality(self.read("raw_air"))

    def weather(self) -> DataFrame:
        """Return flattened weather readings, adding `weather_utc` parsed from `weather_time`. Duplicates are kept."""
        return normalize_times_utc(
            flatten_weather(self.read("raw_weather")), weather_utc="weather_time"
        )

    def feeds(self) -> tuple[DataFrame, DataFrame]:
        return self.air(), self.weather()


class TableStreams(Tables):
    """Reads the input tables as streaming file sources. A large backlog is split into several micro-batches."""

    def read(self, name: str) -> DataFrame:
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
        )
        # A literal source path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
