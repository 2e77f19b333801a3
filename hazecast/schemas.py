"""Explicit schemas. Nothing is inferred on read, which prevents schema drift between runs.

`ds` is the run date, which may differ from the date of a reading. `value` is PM2.5.
Units are µg/m³, °C, km/h, mm and degrees.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


PLACE = record(city_name=STRING, latitude=DOUBLE, longitude=DOUBLE)
INGESTION_METADATA = record(ds=DATE, fetched_at=TIMESTAMP)
RUN_DATE = record(ds=DATE)

# API response payloads, tagged with the city.
AIR_PAYLOAD = record(PLACE, current=record(pm2_5=DOUBLE, pm10=DOUBLE, time=STRING))
WEATHER_PAYLOAD = record(
    PLACE,
    current_weather=record(
        temperature=DOUBLE, windspeed=DOUBLE, precipitation=DOUBLE, time=STRING
    ),
)

# Data lake layers.
PAYLOAD_LINES = record(RUN_DATE, payload=STRING)
FORMATTED_AIR = record(
    RUN_DATE, PLACE, value=DOUBLE, pm10=DOUBLE, timestamp_utc=TIMESTAMP
)
FORMATTED_WEATHER = record(
    RUN_DATE,
    city_name=STRING,
    temperature=DOUBLE,
    windspeed=DOUBLE,
    weather_time=STRING,
)
FORMATTED_FORECASTS = record(
    forecast_id=BIGINT,
    item_index=INT,
    ds=DATE,
    city_name=STRING,
    valid_utc=TIMESTAMP,
    temperature=DOUBLE,
    windspeed=DOUBLE,
    precipitation=DOUBLE,
)
COMBINED = record(
    FORMATTED_AIR,
    temperature=DOUBLE,
    windspeed=DOUBLE,
    weather_time=STRING,
    prediction=DOUBLE,
)
FAILED_POLLS = record(
    RUN_DATE,
    feed=STRING,
    site_id=BIGINT,
    city_name=STRING,
    reason=STRING,
    status=INT,
    attempts=BIGINT,
)
REJECTED_CONTENT = record(
    RUN_DATE, path=STRING, item_index=INT, fault=STRING, content=STRING
)
IMPORTED_FILES = record(INGESTION_METADATA, path=STRING, content=STRING)
_RESPONSE_METADATA = record(
    INGESTION_METADATA,
    response_id=BIGINT,
    feed=STRING,
    site_id=BIGINT,
    city_name=STRING,
)
LANDED_ANSWERS = record(_RESPONSE_METADATA, payload=STRING)
FAILED_ANSWERS = record(_RESPONSE_METADATA, reason=STRING, status=INT, body=STRING)
LIVE_FORMATTED_AIR = record(record(path=STRING, item_index=INT), FORMATTED_AIR)

# Input tables.
SITES = record(site_id=BIGINT, name=STRING, lat=DOUBLE, lon=DOUBLE)
FEED_RESPONSES = record(
    response_id=BIGINT,
    ds=DATE,
    feed=STRING,
    site_id=BIGINT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)
RAW_FILES = record(path=STRING, written_at=TIMESTAMP, content=STRING)
RAW_AIR = record(record(air_id=BIGINT), INGESTION_METADATA, AIR_PAYLOAD)
RAW_WEATHER = record(record(weather_id=BIGINT), INGESTION_METADATA, WEATHER_PAYLOAD)
RAW_FORECASTS = record(
    record(forecast_id=BIGINT),
    INGESTION_METADATA,
    city_name=STRING,
    utc_offset_seconds=INT,
    hourly=record(
        time=ArrayType(STRING),
        temperature=ArrayType(DOUBLE),
        windspeed=ArrayType(DOUBLE),
        precipitation=ArrayType(DOUBLE),
    ),
)
SCORED_ARCHIVE = record(record(row_id=BIGINT, written_at=TIMESTAMP), COMBINED)
