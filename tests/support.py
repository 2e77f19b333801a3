"""Helpers for creating small input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.plans import sql
from hazecast.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

# Force small tables through the large-table code paths: key salting, cell splitting, many partitions, no broadcasts.
SMALL_TASK_CONF = {
    "spark.hazecast.skew.rowsPerTask": "16",
    "spark.hazecast.spatial.pointsPerCell": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is March 1, 2026."""
    return date(2026, 2, 28) + timedelta(days=day_number)


def utc_timestamp(day_number: int, hours: float = 0) -> datetime:
    return datetime(2026, 2, 28, tzinfo=timezone.utc) + timedelta(
        days=day_number, hours=hours
    )


def make_feed_responses(
    day_number: int, level: float = 10.0, status: int = 200
) -> list[dict]:
    """Build synthetic air and weather feed responses for sites 0, 1 and 2."""
    rows = []
    for site_id in range(3):
        bodies = {
            "air": {
                "latitude": 1.0,
                "longitude": 2.0,
                "current": {"pm2_5": level + site_id},
            },
            "weather": {
                "current_weather": {
                    "temperature": site_id,
                    "windspeed": site_id * site_id,
                }
            },
        }
        for feed, body in bodies.items():
            metadata = dict(
                response_id=day_number * 100 + len(rows),
                ds=day(day_number),
                fetched_at=utc_timestamp(day_number),
            )
            rows.append(
                dict(
                    metadata,
                    feed=feed,
                    site_id=site_id,
                    status=status,
                    body=json.dumps(body),
                )
            )
    return rows


def create_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            # Materialize the table so DuckDB does not rely on Parquet statistics, which exclude NaN.
            connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def view(data_dir: str, source: str) -> pa.Table:
    """Return all rows from a shared SQL view or from a subquery over the shared views."""
    return run_sql(data_dir, sql.with_views(f"SELECT * FROM {source}"))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalized to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two multisets of rows are equal. NaN equals NaN, and other floats may differ by `tolerance`."""

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return (math.isnan(a) and math.isnan(b)) or math.isclose(
                a, b, rel_tol=tolerance, abs_tol=tolerance
            )
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, for asserting that files are unchanged."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
