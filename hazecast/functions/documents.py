"""Expressions that serialise rows as JSON documents for a search index."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hazecast.functions.geo import geo_point
from hazecast.functions.numbers import finite_or_null
from hazecast.functions.times import iso_format, to_utc_ntz

_KEEP_NULLS = {"ignoreNullFields": "false"}


def to_json_compatible(value: Column, data_type: DataType) -> Column:
    """Recursively convert decimals to doubles, dates and timestamps to ISO strings, and NaN and infinities to null."""
    match data_type:
        case DoubleType() | FloatType():
            return finite_or_null(value)
        case DecimalType():
            return value.cast("double")
        case DateType():
            return value.cast("string")
        case TimestampType():
            return iso_format(to_utc_ntz(value))
        case TimestampNTZType():
            return iso_format(value)
        case ArrayType():
            return F.transform(
                value, lambda item: to_json_compatible(item, data_type.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, item: to_json_compatible(item, data_type.valueType)
            )
        case StructType():
            fields = [
                to_json_compatible(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
    return value


def row_to_document(schema: StructType) -> Column:
    """Serialise the columns in `schema` as a JSON object, preserving null fields.

    Rows with a finite `latitude` and `longitude` also get a `location` field.
    """
    fields = [
        to_json_compatible(F.col(f"`{field.name}`"), field.dataType).alias(field.name)
        for field in schema
    ]
    document = F.to_json(F.struct(*fields), _KEEP_NULLS)
    if not {"latitude", "longitude"} <= set(schema.names):
        return document
    geotagged_document = F.to_json(
        F.struct(*fields, geo_point().alias("location")), _KEEP_NULLS
    )
    return F.when(geo_point().isNotNull(), geotagged_document).otherwise(document)


def city_day_id() -> Column:
    """Return a deterministic document ID: the SHA-256 of `<ds>|<city_name>`."""
    return F.sha2(
        F.concat(F.col("ds").cast("string"), F.lit("|"), F.col("city_name")), 256
    )
