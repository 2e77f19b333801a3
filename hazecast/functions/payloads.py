"""Strict JSON handling using Spark's variant type.

`from_json` accepts invalid JSON, coerces quoted numbers and lets one malformed field affect other
fields. A variant preserves each value's JSON type, so fields can be validated independently.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from hazecast.functions.columns import ColumnOrName, as_column

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_value(column: ColumnOrName, target_type: str = "variant") -> Column:
    """Parse exactly one well-formed JSON value as `target_type`, returning null for any other input.

    Spark ignores content after the first value. To detect it, the text is wrapped in an array with its
    own hash appended as a sentinel, which is the second element only if there is no trailing content.
    """
    text = as_column(column)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda parts: F.try_variant_get(parts, "$[1]", "bigint") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", target_type)


def parse_json_array(column: ColumnOrName) -> Column:
    """Parse exactly one well-formed JSON array into its elements, returning null for any other input.

    Each element is a separate variant, so the array may exceed the variant size limit. Trailing
    content is detected with a hash sentinel, as in `parse_json_value`.
    """
    text = as_column(column)
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(",["), sentinel.cast("string"), F.lit("]]")
    )
    parsed = F.array(
        F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    )
    validated = F.filter(
        parsed,
        lambda parts: F.try_variant_get(F.get(F.get(parts, 1), 0), "$", "bigint")
        == sentinel,
    )
    return F.get(F.get(validated, 0), 0)


def get_member(value: ColumnOrName, path: str) -> Column:
    """Return the variant at `path`. The result is SQL null only if the field is missing."""
    return F.try_variant_get(value, path, "variant")


def is_object(value: ColumnOrName, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def json_number(value: ColumnOrName, path: str) -> Column:
    """Return the JSON number at `path`, or null for any other type, including quoted numbers."""
    is_string_or_boolean = F.schema_of_variant(get_member(value, path)).isin(
        "STRING", "BOOLEAN"
    )
    return F.when(~is_string_or_boolean, F.try_variant_get(value, path, "double"))


def json_string(value: ColumnOrName, path: str) -> Column:
    """Return the JSON string at `path`, or null for any other type."""
    is_string = F.schema_of_variant(get_member(value, path)) == "STRING"
    return F.when(is_string, F.try_variant_get(value, path, "string"))


def decode_json_payload(
    value: ColumnOrName, schema: StructType, path: str = "$"
) -> list[Column]:
    """Extract one column per field in `schema`. Missing fields and JSON type mismatches become null."""
    return [
        _decode(value, field.dataType, f"{path}.{field.name}").alias(field.name)
        for field in schema
    ]


def _decode(value: ColumnOrName, data_type: DataType, path: str) -> Column:
    match data_type:
        case StructType():
            return F.struct(*decode_json_payload(value, data_type, path))
        case DoubleType():
            return json_number(value, path)
        case StringType():
            return json_string(value, path)
    raise TypeError(
        f"A payload holds objects, numbers and strings, but {path} is {data_type.simpleString()}."
    )


def set_member(column: ColumnOrName, name: str, value: ColumnOrName) -> Column:
    """Set the top-level field `name` to `value` in a well-formed JSON object and return single-line JSON.

    All other fields and the original number formatting are preserved.
    """
    text = F.replace(F.replace(column, F.lit("\n")), F.lit("\r"))
    has_field = F.array_contains(F.json_object_keys(column), name)
    base_json = F.when(has_field, _drop_member(text, name)).otherwise(text)
    object_body = F.regexp_extract(base_json, r"(?s)\A\s*\{\s*(.*)\}", 1)
    new_field_json = F.to_json(
        F.struct(as_column(value).alias(name)), {"ignoreNullFields": "false"}
    )
    fragments = F.array_remove(
        F.array(object_body, F.substr(new_field_json, F.lit(2))), ""
    )
    return F.concat(F.lit("{"), F.array_join(fragments, ","))


def _drop_member(text: Column, name: str) -> Column:
    # A variant round trip would turn 20.0 into 20, so encode numbers as strings ("20.0:") and strings as ":text".
    encoded = F.regexp_replace(
        text, rf'"({_STRING_CONTENT})"|(-?\d[\d.eE+-]*)', '"$2:$1"'
    )
    fields = F.try_parse_json(encoded).try_cast("map<string,variant>")
    filtered_json = F.to_json(F.map_filter(fields, lambda key, _: key != f":{name}"))
    return F.regexp_replace(
        filtered_json, rf'("):({_STRING_CONTENT}")|"([^":]+):"', "$1$2$3"
    )
