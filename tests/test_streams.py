"""Tests that streaming jobs produce the same tables regardless of batching, input order and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazecast import schemas
from hazecast.catalog import LANDED_RESPONSES, LIVE_FORMATTED_AIR, LIVE_REJECTED_AIR
from hazecast.plans import sql, streams
from hazecast.plans.registry import named_queries
from hazecast.sources.lake import Lake
from hazecast.sources.tables import TABLE_SCHEMAS, Tables, TableStreams
from hazecast.streaming import alerts, landing, readings, scoring
from hazecast.streaming.sinks import LakeSink, await_queries
from tests import awkward_tables
from tests.support import (
    make_feed_responses,
    create_arrow_table,
    assert_same_rows,
    day,
    get_file_mtimes,
    utc_timestamp,
    run_sql,
)

NUM_BATCHES = 3


def write_input_batch(input_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[table], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_checkpoint_commits(lake: Lake) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(lake.root, "_checkpoints").rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def sink(spark, tmp_path) -> LakeSink:
    return LakeSink(Lake(spark, str(tmp_path / "lake")))


@pytest.mark.parametrize(
    "name", [name for name in sql.names() if name.startswith("stream_")]
)
def test_stream_matches_sql_after_out_of_order_input_restarts_and_replays(
    spark, name, sink, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(Lake, "temporary", lambda spark: sink.lake)
    if name == "stream_score_weather":
        scoring.train_live_model(sink.lake, *Tables(spark, awkward_dir).feeds())
        monkeypatch.setattr(streams.scoring, "train_live_model", lambda *args: None)
    tables = awkward_tables.generate_tables()
    write_input_batch(tmp_path, "sites", tables.pop("sites"))
    for rows in tables.values():
        random.Random(1).shuffle(rows)

    for batch_index in range(NUM_BATCHES):
        for table, rows in tables.items():
            write_input_batch(tmp_path, table, rows[batch_index::NUM_BATCHES])
        result = named_queries()[name](spark, str(tmp_path))
        delete_last_checkpoint_commits(sink.lake)

    assert_same_rows(result, run_sql(awkward_dir, sql.load_statement(name)))


def make_high_reading(air_id: int, hours: float, value: float = 60.0) -> dict:
    measurement = dict(pm2_5=value, time=f"{utc_timestamp(1, hours):%Y-%m-%dT%H:%M:%S}")
    return dict(
        air_id=air_id,
        ds=day(9),
        fetched_at=utc_timestamp(9),
        city_name="Alder",
        current=measurement,
    )


def test_late_reading_merges_two_alerts(spark, sink, tmp_path):
    def ingest_and_read_alerts(*rows: dict):
        write_input_batch(tmp_path, "raw_air", list(rows))
        await_queries(
            alerts.track_alerts(sink, TableStreams(spark, str(tmp_path)).air())
        )
        return (
            alerts.alert_table(sink.lake)
            .read()
            .select("first_utc", "last_utc", "readings", "peak_value")
        )

    assert (
        ingest_and_read_alerts(
            make_high_reading(1, 0),
            make_high_reading(2, 60),
            make_high_reading(3, 90.01),
        ).count()
        == 3
    )
    assert_same_rows(
        ingest_and_read_alerts(
            make_high_reading(4, 30, 99.0),
            make_high_reading(1, 0),
            make_high_reading(5, 75, 50.0),
        ),
        [
            (utc_timestamp(1), utc_timestamp(1, 60), 3, 99.0),
            (utc_timestamp(1, 90.01), utc_timestamp(1, 90.01), 1, 60.0),
        ],
    )


def test_stream_with_trigger_interval_processes_new_files_while_running(
    spark, tmp_path
):
    sink = LakeSink(Lake(spark, str(tmp_path / "lake")), interval="100 milliseconds")
    write_input_batch(tmp_path, "raw_air", [make_high_reading(1, 5)])
    (query,) = readings.track_latest_readings(
        sink, TableStreams(spark, str(tmp_path)).air()
    )
    try:
        query.processAllAvailable()
        write_input_batch(
            tmp_path / "incoming",
            "raw_air",
            [make_high_reading(2, 9), make_high_reading(3, 1)],
        )
        (tmp_path / "incoming/raw_air.parquet/0.parquet").rename(
            tmp_path / "raw_air.parquet/1.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        readings.latest_readings(sink.lake).read().select("air_id"), [(2,)]
    )


def test_unreadable_files_are_quarantined(spark, sink, tmp_path):
    # The truncated JSON file is synthetic test data.
    contents = {"cut": '[{"city', "good": '[{"city_name": "Alder"}]', "none": "[]"}
    raw_dir = f"data/raw/environment/air/{day(1)}"
    raw_files = [
        dict(path=f"{raw_dir}/{name}.json", content=text)
        for name, text in contents.items()
    ]
    write_input_batch(tmp_path, "raw_files", raw_files)
    await_queries(
        landing.format_air_files(
            sink, TableStreams(spark, str(tmp_path)).read("raw_files")
        )
    )
    assert_same_rows(
        sink.lake.streamed(LIVE_FORMATTED_AIR).select("city_name"), [("Alder",)]
    )
    rejected = sink.lake.streamed(LIVE_REJECTED_AIR).select(
        *schemas.REJECTED_CONTENT.names
    )
    assert_same_rows(
        rejected, [(day(1), f"{raw_dir}/cut.json", -1, "unreadable", '[{"city')]
    )


def test_file_with_old_modification_time_is_not_skipped(spark, sink, tmp_path):
    for batch_index, age_days in enumerate([0, 30]):
        write_input_batch(tmp_path, "raw_air", [make_high_reading(batch_index, 5)])
        mtime = time.time() - age_days * 86_400
        os.utime(tmp_path / f"raw_air.parquet/{batch_index}.parquet", (mtime, mtime))
        await_queries(
            readings.deduplicate(sink, TableStreams(spark, str(tmp_path)).air())
        )
    assert_same_rows(
        readings.unique_readings(sink.lake).read().select("air_id"), [(0,), (1,)]
    )


def write_air_and_weather_batch(
    input_dir: Path, reading_ids: range, hours: float, base_pm25: float = 60.0
) -> None:
    """Write one air and one weather reading per ID across 40 cities. PM2.5 is `base_pm25` plus the temperature."""
    air_rows, weather_rows = [], []
    for reading_id in reading_ids:
        reading = make_high_reading(reading_id, hours, base_pm25 + reading_id % 4) | {
            "city_name": f"City {reading_id % 40}"
        }
        measurement = dict(
            temperature=reading_id % 4,
            windspeed=reading_id % 5,
            time=reading["current"]["time"],
        )
        air_rows.append(reading)
        weather_rows.append(
            dict(reading, weather_id=reading_id, current_weather=measurement)
        )
    write_input_batch(input_dir, "raw_air", air_rows)
    write_input_batch(input_dir, "raw_weather", weather_rows)


def test_retraining_between_runs_does_not_change_stream_model(
    spark, sink, tmp_path, monkeypatch
):
    monkeypatch.setattr(Lake, "temporary", lambda spark: sink.lake)
    for first_id, base_pm25 in [(0, 10.0), (40, 100.0)]:
        write_air_and_weather_batch(
            tmp_path, range(first_id, first_id + 40), 0, base_pm25
        )
        scored = streams.stream_score_weather(spark, str(tmp_path))
    assert_same_rows(
        scored.select("weather_id", "prediction"),
        [(weather_id, 10.0 + weather_id % 4) for weather_id in range(80)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_pollution_alerts",
        "stream_latest_city_reading",
        "stream_rolling_pollution",
        "stream_join_air_weather",
    ],
)
def test_small_batch_with_many_cities_does_not_rewrite_existing_files(
    spark, name, sink, tmp_path, monkeypatch
):
    monkeypatch.setattr(Lake, "temporary", lambda spark: sink.lake)
    write_air_and_weather_batch(tmp_path, range(2000), 5)
    named_queries()[name](spark, str(tmp_path))
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(sink.lake.root).items()
        if path.suffix == ".parquet"
    }

    write_air_and_weather_batch(tmp_path, range(2000, 2040), 5.5)
    named_queries()[name](spark, str(tmp_path))
    assert (
        initial_mtimes
        and initial_mtimes.items() < get_file_mtimes(sink.lake.root).items()
    )


def test_skewed_site_responses_are_written_by_multiple_tasks(
    spark, sink, tmp_path, tiny_tasks
):
    write_input_batch(tmp_path, "sites", [dict(site_id=0, name="Alder")])
    write_input_batch(
        tmp_path,
        "feed_responses",
        [
            make_feed_responses(1)[0] | {"response_id": response_id}
            for response_id in range(800)
        ],
    )
    input_streams = TableStreams(spark, str(tmp_path))
    sites = Tables(spark, str(tmp_path)).read("sites")
    await_queries(
        landing.land_responses(sink, input_streams.read("feed_responses"), sites)
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(sink.lake.path(LANDED_RESPONSES)).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 800 and max(rows_per_file) < 300
