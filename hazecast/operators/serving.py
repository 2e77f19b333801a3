"""Convert scored rows to search index documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.functions.documents import city_day_id, row_to_document
from hazecast.functions.geo import geo_point, is_valid_position
from hazecast.functions.numbers import to_float
from hazecast.functions.times import parse_observation_time
from hazecast.operators.ranking import running_totals_per_key

# Explicitly mapped index fields. All other fields use dynamic mapping.
INDEX_FIELDS = {
    "location": "geo_point",
    "timestamp_utc": "date",
    "weather_time": "date",
    "value": "float",
    "prediction": "float",
    "temperature": "float",
    "windspeed": "float",
}

# Lake metadata columns, which are excluded from documents.
METADATA_COLUMNS = ("ds", "row_id", "written_at")


def index_mapping() -> dict:
    return {
        "mappings": {
            "properties": {
                name: {"type": field_type} for name, field_type in INDEX_FIELDS.items()
            }
        }
    }


def _index_type_conversions() -> dict[str, Column]:
    float_casts = {
        name: to_float(name)
        for name, field_type in INDEX_FIELDS.items()
        if field_type == "float"
    }
    return {"weather_time": parse_observation_time("weather_time"), **float_casts}


def apply_index_schema(scored: DataFrame) -> DataFrame:
    """Cast columns to the index types and add `location`. Values that cannot be cast become null."""
    return scored.withColumns({**_index_type_conversions(), "location": geo_point()})


def find_mapping_rejects(scored: DataFrame) -> DataFrame:
    """Return each row once per `field_name` whose value the index would reject. Nulls are always accepted."""
    checks = {
        name: F.col(name).isNotNull() & typed.isNull()
        for name, typed in _index_type_conversions().items()
    }
    checks["location"] = geo_point().isNotNull() & ~is_valid_position()
    rejected_fields = F.array(
        *(F.when(is_invalid, name) for name, is_invalid in checks.items())
    )
    return scored.withColumn("field_name", F.explode(rejected_fields)).where(
        F.col("field_name").isNotNull()
    )


def to_documents(scored: DataFrame) -> DataFrame:
    """Build one document per scored row, including duplicates, as `ds`, `doc_id` and `document`.

    The id is `row_id` if that column exists. Otherwise it is the city and run date, with a row number
    suffix from the city's second row onward, so that a rerun overwrites the previous run's documents.
    """
    content = scored.drop(*METADATA_COLUMNS)
    document = row_to_document(content.schema).alias("document")
    if "row_id" in scored.columns:
        return scored.select(
            "ds", F.col("row_id").cast("string").alias("doc_id"), document
        )
    numbered = running_totals_per_key(
        scored, ["ds", "city_name"], content.drop("city_name").columns, place=F.lit(1)
    )
    doc_id = F.concat_ws("-", city_day_id(), F.when(F.col("place") > 1, F.col("place")))
    return numbered.select("ds", doc_id.alias("doc_id"), document)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each exported `document` and add its fields as columns. Timestamps remain strings."""
    field_types = {
        field.name: field.dataType
        for field in schemas.COMBINED
        if field.name not in METADATA_COLUMNS
    }
    field_types |= {
        "timestamp_utc": schemas.STRING,
        "location": schemas.record(lat=schemas.DOUBLE, lon=schemas.DOUBLE),
    }
    parsed = documents.withColumn(
        "members", F.from_json("document", schemas.record(**field_types))
    )
    return parsed.select(*documents.columns, "members.*")
