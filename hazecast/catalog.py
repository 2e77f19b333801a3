"""Definitions of the air and weather feeds and their data lake datasets."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from hazecast import schemas


@dataclass(frozen=True)
class Dataset:
    """A data lake table, stored under `data/<layer>/<group>/<entity>/<date>/`."""

    layer: str
    group: str
    entity: str
    schema: StructType
    file_format: str = "parquet"

    @property
    def folder(self) -> str:
        return f"data/{self.layer}/{self.group}/{self.entity}"


@dataclass(frozen=True)
class Feed:
    """An API that reports current readings for a location, and the datasets that store its responses.

    `block` is the payload field that contains the reading, and `measures` are the requested metrics.
    `imported` stores array files imported from a file listing, and `readings` is the source table for analytics.
    """

    name: str
    endpoint: str
    parameters: str
    payload: StructType
    block: str
    measures: tuple[str, ...]
    raw: Dataset
    imported: Dataset
    readings: Dataset
    formatted: Dataset
    failed_polls: Dataset
    rejected: Dataset


AIR = Feed(
    name="air",
    endpoint="https://air.example/v1/air-quality",
    parameters="current=pm10,pm2_5",
    payload=schemas.AIR_PAYLOAD,
    block="current",
    measures=("pm2_5", "pm10"),
    raw=Dataset("raw", "environment", "air", schemas.PAYLOAD_LINES, "text"),
    imported=Dataset("raw", "environment", "air_imports", schemas.IMPORTED_FILES),
    readings=Dataset("formatted", "readings", "raw_air.parquet", schemas.RAW_AIR),
    formatted=Dataset("formatted", "environment", "air", schemas.FORMATTED_AIR),
    failed_polls=Dataset(
        "quarantine", "environment", "air_polls", schemas.FAILED_POLLS
    ),
    rejected=Dataset(
        "quarantine", "environment", "air_content", schemas.REJECTED_CONTENT
    ),
)
WEATHER = Feed(
    name="weather",
    endpoint="https://weather.example/v1/forecast",
    parameters="current_weather=true",
    payload=schemas.WEATHER_PAYLOAD,
    block="current_weather",
    measures=("temperature", "windspeed"),
    raw=Dataset("raw", "weather", "meteo", schemas.PAYLOAD_LINES, "text"),
    imported=Dataset("raw", "weather", "meteo_imports", schemas.IMPORTED_FILES),
    readings=Dataset(
        "formatted", "readings", "raw_weather.parquet", schemas.RAW_WEATHER
    ),
    formatted=Dataset("formatted", "weather", "meteo", schemas.FORMATTED_WEATHER),
    failed_polls=Dataset("quarantine", "weather", "meteo_polls", schemas.FAILED_POLLS),
    rejected=Dataset(
        "quarantine", "weather", "meteo_content", schemas.REJECTED_CONTENT
    ),
)
FEEDS = (AIR, WEATHER)

RESPONSES = Dataset("raw", "feeds", "responses", schemas.FEED_RESPONSES)
FORECASTS = Dataset("formatted", "weather", "forecasts", schemas.FORMATTED_FORECASTS)
PREDICTIONS = Dataset("combined", "analytics", "predictions", schemas.COMBINED)

# Append sinks for the landing and formatting streams.
LANDED_RESPONSES = Dataset("raw", "feeds", "live_payloads", schemas.LANDED_ANSWERS)
FAILED_RESPONSES = Dataset(
    "quarantine", "feeds", "live_answers", schemas.FAILED_ANSWERS
)
LIVE_FORMATTED_AIR = Dataset(
    "formatted", "environment", "live_air", schemas.LIVE_FORMATTED_AIR
)
LIVE_REJECTED_AIR = Dataset(
    "quarantine", "environment", "live_air_content", schemas.REJECTED_CONTENT
)

# Maps each pollutant's name in reports to its column in the flattened air readings.
POLLUTANTS = {"pm2_5": "value", "pm10": "pm10"}
DAILY_FEATURES = ("temperature", "windspeed")
WEATHER_FACTORS = ("temperature", "windspeed", "precipitation")
