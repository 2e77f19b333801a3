import json
import random
import struct
from datetime import date, datetime
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.functions.documents import row_to_document
from hazecast.functions.geo import chord_to_arc_m, to_cartesian
from hazecast.functions.names import normalize_name
from hazecast.functions.numbers import format_plain_decimal
from hazecast.functions.payloads import (
    decode_json_payload,
    parse_json_value,
    set_member,
)
from hazecast.functions.times import HOUR, floor_time, parse_observation_time, utc_date
from hazecast.session import allow_duplicate_json_keys
from tests.support import INF, NAN, create_df, utc_timestamp, to_sorted_rows


def evaluate(spark, expression, data_type: str, inputs) -> dict:
    """Evaluate `expression` with each input as column `x` and return a mapping from input to result."""
    allow_duplicate_json_keys(spark)
    return dict(
        to_sorted_rows(
            create_df(spark, f"x {data_type}", [(value,) for value in inputs]).select(
                "x", expression
            )
        )
    )


def test_parses_valid_observation_times_and_returns_null_for_invalid(spark):
    valid_cases = {
        "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
        "2026-03-02T14:00Z": datetime(2026, 3, 2, 14),
        "2026-03-02T14:00+05:30": datetime(2026, 3, 2, 8, 30),
        "2026-03-02T14:00:07-18:00": datetime(2026, 3, 3, 8, 0, 7),
        "2024-02-29T23:59:59.9999999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "0001-01-01T00:00": datetime(1, 1, 1),
    }
    invalid_inputs = [
        "2026-02-29T10:00",
        "0000-01-01T10:00",
        "2026-03-02T24:00",
        "2026-03-02T10:00:60",
        "2026-03-02T10:00+18:01",
        "2026-03-02T10:00+05:60",
        "2026-03-02T10:00+0530",
        "2026-03-02T10:00.5",
        "2026-03-02T10:00:00.",
        "2026-03-02t10:00",
        "2026-03-02T10:00z",
        "2026-03-02T10:00\n",
        "2026-3-2T10:00",
        "٢٠٢٦-03-02T10:00",
        "now",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_observation_time("x"), "string", expected) == expected


def test_time_zone_applies_only_to_timestamps_without_offset(spark):
    expected = {
        "2026-01-10T14:00": datetime(2026, 1, 10, 13),
        "2026-07-10T14:00:30.5": datetime(2026, 7, 10, 12, 0, 30, 500_000),
        "2026-07-10T14:00Z": datetime(2026, 7, 10, 14),
    }
    assert (
        evaluate(spark, parse_observation_time("x", "Europe/Paris"), "string", expected)
        == expected
    )


def test_utc_truncation_handles_pre_epoch_timestamps(spark):
    time_col = parse_observation_time("x")
    actual = evaluate(
        spark,
        F.struct(floor_time(time_col, HOUR), utc_date(time_col)),
        "string",
        ["1969-12-31T23:30"],
    )
    assert list(actual["1969-12-31T23:30"].values()) == [
        utc_timestamp(1).replace(1969, 12, 31, 23),
        date(1969, 12, 31),
    ]


def test_format_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(3)
    numbers = [
        7.0,
        12.5,
        -0.0004,
        0.001,
        1e7,
        1e-7,
        2e23,
        1e23,
        123456789.125,
        5e-324,
        1.7976931348623157e308,
    ]
    numbers += [
        round(rng.uniform(-200, 200), rng.randrange(17)) or 1.0 for _ in range(3000)
    ]
    numbers += [rng.uniform(-1, 1) * 10.0 ** -rng.randrange(3, 20) for _ in range(500)]
    expected = {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
    assert evaluate(spark, format_plain_decimal("x"), "double", numbers) == expected
    assert evaluate(spark, format_plain_decimal("x"), "double", [-0.0]) == {0.0: "0.0"}


def test_format_plain_decimal_round_trips_arbitrary_finite_doubles(spark):
    rng = random.Random(4)
    numbers = filter(
        np.isfinite, (struct.unpack("d", rng.randbytes(8))[0] for _ in range(300))
    )
    for number, text in evaluate(
        spark, format_plain_decimal("x"), "double", numbers
    ).items():
        assert float(text) == number and set(text) <= set("-.0123456789")


def test_parse_json_value_accepts_only_single_well_formed_value(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, 5',
        '{"a": 1}]',
        '{"a": 1}, 0] x',
        '{"a": NaN}',
        "{'a': 1}",
    ]
    malformed += [
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "x\ty"}',
        '{"a": 1} // note',
        "",
        " ",
    ]
    expected = {
        ' {"a": 1}\r\n': '{"a":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
        "null": "null",
    } | dict.fromkeys(malformed)
    assert (
        evaluate(spark, F.to_json(parse_json_value("x")), "string", expected)
        == expected
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    payload = '{"city_name": 5, "latitude": true, "longitude": 3, "current": {"pm2_5": "7", "pm10": 1e2, "TIME": "x"}}'
    decoded = F.struct(*decode_json_payload(parse_json_value("x"), schemas.AIR_PAYLOAD))
    assert evaluate(spark, decoded, "string", [payload])[payload] == {
        "city_name": None,
        "latitude": None,
        "longitude": 3.0,
        "current": {"pm2_5": None, "pm10": 100.0, "time": None},
    }


def test_set_member_preserves_other_fields_verbatim(spark):
    bodies = [
        "{}",
        " {\r\n} ",
        '{"city_name": 1}',
        '{"city\\u005fname": "Old", "n": 20.0, "huge": 1e400, "long": 0.12345678901234567890123456789012345678901}',
        '{"city_name": "A", "city_name": "B", "in": [{"city_name": -0.0}, "1:", ":", "\\"}, 5", "\\\\"], "": null}',
        '{"text": "line\\nbreak   $1", "in": {"city_name": "Inner"}}\n',
        json.dumps({"city_name": None, "note": 'x"' * 20_000}),
    ]
    city_name = 'New "\\" $1 市'

    def parse_lossless(text: str, **options):
        return json.loads(
            text, parse_float=lambda literal: ("number", literal), **options
        )

    for body, tagged in evaluate(
        spark, set_member("x", "city_name", F.lit(city_name)), "string", bodies
    ).items():
        assert parse_lossless(tagged) == {
            **parse_lossless(body),
            "city_name": city_name,
        }
        assert len(parse_lossless(tagged, object_pairs_hook=list)) == len(
            parse_lossless(tagged)
        )
        assert "\n" not in tagged and "\r" not in tagged


def test_row_to_document_serializes_columns_by_type(spark):
    schema = (
        "`a.price` decimal(9, 2), opened date, seen timestamp, clock timestamp_ntz, level double, missing string,"
        "parts array<struct<at: timestamp, level: float>>, limits map<string, double>"
    )
    row = (
        *(
            Decimal("12.50"),
            date(2026, 5, 12),
            utc_timestamp(8, 2.5),
            datetime(2026, 3, 8, 2, 30, 0, 250_000),
            NAN,
            None,
        ),
        *([{"at": utc_timestamp(1), "level": INF}, None], [("top", -INF)]),
    )
    df = create_df(spark, schema, [row])
    assert json.loads(df.select(row_to_document(df.schema)).first()[0]) == {
        "a.price": 12.5,
        "opened": "2026-05-12",
        "seen": "2026-03-08T02:30:00",
        "clock": "2026-03-08T02:30:00.250000",
        "level": None,
        "missing": None,
        "parts": [{"at": "2026-03-01T00:00:00", "level": None}, None],
        "limits": {"top": None},
    }


def test_computes_great_circle_distances(spark):
    distances = {
        (0.0, 0.0, 0.0, 1.0): 111_195,
        (0.0, 179.5, 0.0, -179.5): 111_195,
        (89.5, 0.0, 89.5, 180.0): 111_195,
    }
    distances |= {(10.0, 20.0, -10.0, -160.0): 20_015_087, (90.0, 5.0, 90.0, -70.0): 0}
    df = create_df(spark, "a double, b double, c double, d double", distances)
    start = to_cartesian("a", "b")
    end = to_cartesian("c", "d")
    chord = F.sqrt(sum((start[axis] - end[axis]) ** 2 for axis in start))
    assert {
        row[:4]: row[4] for row in df.select("*", chord_to_arc_m(chord)).collect()
    } == distances


def test_normalizes_name_spaces_unicode_form_and_case(spark):
    expected = {" ÉVORA ": "évora", "\tA": "\ta", "ISPARTA": "isparta", None: None}
    assert evaluate(spark, normalize_name("x"), "string", expected) == expected
