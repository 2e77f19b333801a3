"""Test parsing of very large, deeply nested and malformed JSON array files."""

import json

import pytest
from pyspark.sql import functions as F

from hazecast.functions.payloads import parse_json_array
from hazecast.plans import checks, lake_jobs
from hazecast.quality.raw_layer import TOO_DEEP
from hazecast.session import allow_duplicate_json_keys
from tests.support import assert_same_rows, day, create_df, write_tables

AIR_FILE = f"data/raw/environment/air/{day(1)}/all.json"


def test_parse_json_array_accepts_only_a_single_well_formed_array(spark):
    # These invalid inputs are synthetic.
    invalid_inputs = [
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[1],[0]] x",
        "[1",
        '[{"a": 1}, {"b"',
        "[1,]",
        "[NaN]",
        "['a']",
    ]
    invalid_inputs += [
        "[01]",
        '["x\ty"]',
        "[1] // note",
        "[-Infinity]",
        '{"a": 1}',
        "null",
        '""',
        '"[1]"',
        "7",
        "",
        " ",
    ]
    expected = {
        " []\n": "[]",
        '[null, {"a": 1, "a": "2"}, [3]]': '[null,{"a":"2"},[3]]',
    } | dict.fromkeys(invalid_inputs)
    allow_duplicate_json_keys(spark)
    parsed = create_df(spark, "x string", zip(expected)).select(
        "x", F.to_json(parse_json_array("x"))
    )
    assert dict(parsed.collect()) == expected


@pytest.fixture(scope="module")
def huge_file(tmp_path_factory) -> str:
    """Write tables with one JSON array of 140 payloads that exceeds the 128 MiB VARIANT size limit."""
    payloads = [
        {"city_name": "Alder", "current": {"pm2_5": i}, "notes": "x" * 2**20}
        for i in range(140)
    ]
    return write_tables(
        tmp_path_factory.mktemp("huge"),
        raw_files=[dict(path=AIR_FILE, content=json.dumps(payloads))],
    )


def test_array_over_variant_size_limit_is_fully_parsed(spark, huge_file):
    assert_same_rows(
        lake_jobs.format_air_quality(spark, huge_file).select("value"),
        zip(map(float, range(140))),
    )
    faults = checks.raw_file_faults(spark, huge_file).select("item_index", "fault")
    assert_same_rows(faults, [(item_index, "bad_time") for item_index in range(140)])


def test_schema_drift_reports_excessive_nesting(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_files=[dict(path=AIR_FILE, content="[" * 200_000 + "]" * 200_000)]
    )
    assert_same_rows(
        checks.raw_schema_drift(spark, input_dir).select("field_path", "occurrences"),
        [(TOO_DEEP, 1)],
    )
