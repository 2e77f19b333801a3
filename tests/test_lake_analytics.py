"""End-to-end tests from batch and streaming ingestion to the reading tables, audits and dashboards."""

import json
from pathlib import Path

import numpy as np
import pytest

from hazecast import schemas
from hazecast.catalog import AIR, FEEDS, PREDICTIONS, WEATHER
from hazecast.jobs.audit import audit_raw_layer
from hazecast.jobs.combine import combine_days
from hazecast.jobs.daily import backfill
from hazecast.jobs.formatting import format_feed
from hazecast.jobs.ingest import import_files, ingest_feed
from hazecast.jobs.readings import build_readings, reading_tables
from hazecast.models.prediction import LINEAR
from hazecast.plans import joins, lake_jobs
from hazecast.sources.lake import Lake
from hazecast.sources.tables import Tables, TableStreams
from hazecast.streaming import landing
from hazecast.streaming.sinks import LakeSink, await_queries
from tests.support import (
    make_feed_responses,
    assert_same_rows,
    day,
    get_file_mtimes,
    create_df,
    utc_timestamp,
    to_sorted_rows,
    view,
    write_tables,
)
from tests.test_daily_job import SITES, expected_raw_payloads, extract_number


def make_json_array_file(feed, day_number: int, *payloads) -> dict:
    path = f"{feed.raw.folder}/{day(day_number)}/all.json"
    return dict(
        path=path, written_at=utc_timestamp(day_number), content=json.dumps(payloads)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Build a raw layer with imported files and ingested responses on day 1, and streamed responses on day 2."""
    time = f"{day(1)}T10:00"
    air = {
        "city_name": "Cedar",
        "latitude": 50.01,
        "longitude": 8.01,
        "current": {"pm2_5": 7, "time": time},
    }
    block = {"temperature": 3, "windspeed": 4, "precipitation": 0.5, "time": time}
    weather = {
        "city_name": "Elm",
        "latitude": 50.02,
        "longitude": 8.02,
        "current_weather": block,
    }
    raw_files = [
        make_json_array_file(AIR, 1, air, air, 42),
        make_json_array_file(WEATHER, 1, weather),
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            sites=SITES,
            feed_responses=make_feed_responses(2),
            raw_files=raw_files,
        ),
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    sites = tables.read("sites")
    for feed in FEEDS:
        import_files(lake, feed, tables.read("raw_files"))
        ingest_feed(
            lake,
            feed,
            sites,
            create_df(spark, schemas.FEED_RESPONSES, make_feed_responses(1)),
            [day(1)],
        )
    await_queries(
        landing.land_responses(
            LakeSink(lake),
            TableStreams(spark, tables.folder).read("feed_responses"),
            sites,
        )
    )
    return lake


def test_readings_cover_all_sources_have_stable_ids_and_join_by_grid_cell(spark, lake):
    assert build_readings(lake, [day(1), day(2)]) == 15
    tables = reading_tables(lake)
    assert_same_rows(
        lake.table(AIR.rejected).read().select("item_index", "content"), [(2, "42")]
    )
    joined = joins.join_grid_cell_hour(spark, tables.folder).select(
        "city_name", "value", "mean_temperature"
    )
    assert_same_rows(joined, [("Cedar", 7.0, 3.0)] * 2)
    assert_same_rows(tables.weather().select("precipitation").dropna(), [(0.5,)])

    rows_before = to_sorted_rows(tables.air())
    day2_mtimes = get_file_mtimes(f"{lake.path(AIR.readings)}/ds={day(2)}")
    assert build_readings(lake, [day(1)]) == 9
    assert (
        to_sorted_rows(tables.air()) == rows_before
        and get_file_mtimes(f"{lake.path(AIR.readings)}/ds={day(2)}") == day2_mtimes
    )


def test_backfill_and_audit_cover_all_ingestion_sources(lake):
    assert backfill(lake, algorithm=LINEAR) == [day(1), day(2)]
    assert_same_rows(
        lake.table(PREDICTIONS).read().groupBy("ds").count(), [(day(1), 5), (day(2), 5)]
    )

    Path(lake.path(AIR.raw), "stray.json").write_text("[]")
    reports = {
        name: table.read()
        for name, table in audit_raw_layer(lake, [day(1), day(2)]).items()
    }
    assert_same_rows(
        reports["inventory"].where("NOT conforms").select("path"),
        [(f"{AIR.raw.folder}/stray.json",)],
    )
    assert_same_rows(
        reports["inventory"].where("conforms").select("entity").distinct(),
        [("air",), ("meteo",)],
    )
    expected_faults = [
        (day(1), "not_object", 1),
        (day(1), "bad_time", 6),
        (day(2), "bad_time", 6),
    ]
    assert_same_rows(
        reports["faults"].groupBy("raw_ds", "fault").count(), expected_faults
    )
    pm2_5_types = (
        reports["schema_drift"]
        .where("field_path = 'current.pm2_5'")
        .select("raw_ds", "json_type", "occurrences")
    )
    assert_same_rows(
        pm2_5_types,
        [(day(1), "integer", 2), (day(1), "fractional", 3), (day(2), "fractional", 3)],
    )


def test_combine_days_reads_air_data_formatted_only_by_streaming(spark, tmp_path):
    weather = {
        "city_name": "Alder",
        "current_weather": {"temperature": 1, "windspeed": 2},
    }
    raw_files = [
        make_json_array_file(AIR, 1, {"city_name": "Alder", "current": {"pm2_5": 4}}),
        make_json_array_file(WEATHER, 1, weather),
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    input_dir = write_tables(tmp_path, raw_files=raw_files)
    await_queries(
        landing.format_air_files(
            LakeSink(lake), TableStreams(spark, input_dir).read("raw_files")
        )
    )
    for feed in (WEATHER, AIR):
        format_feed(lake, feed, [day(1)], Tables(spark, input_dir).read("raw_files"))
        assert combine_days(lake, [day(1)], LINEAR) == 1


def test_readings_query_returns_all_payloads_from_both_sources_with_unique_ids(
    spark, data_dir
):
    file_payloads = view(data_dir, "(SELECT feed, ds, item::VARCHAR FROM payloads)")
    payloads = [
        (feed, ds, json.loads(item)) for feed, ds, item in to_sorted_rows(file_payloads)
    ]
    payloads += [
        (feed.name, *record)
        for feed in FEEDS
        for record in expected_raw_payloads(data_dir, feed.name)
    ]
    expected = []
    for feed, ds, payload in payloads:
        air, weather = (
            payload.get(feed_spec.block) if feed_spec.name == feed else None
            for feed_spec in FEEDS
        )
        time = (
            (air or weather).get("time") if isinstance(air or weather, dict) else None
        )
        city, time = (
            text if isinstance(text, str) else None
            for text in (payload.get("city_name"), time)
        )
        measures = [extract_number(air, name) for name in AIR.measures]
        measures += [
            extract_number(weather, name)
            for name in (*WEATHER.measures, "precipitation")
        ]
        expected.append(
            (
                feed,
                ds,
                city,
                extract_number(payload, "latitude"),
                extract_number(payload, "longitude"),
                time,
                *measures,
            )
        )

    readings = lake_jobs.readings_from_raw_layer(spark, data_dir)
    assert_same_rows(readings.drop("reading_id"), expected)
    assert readings.select("feed", "reading_id").dropna().distinct().count() == len(
        expected
    )


def test_daily_dashboards_exclude_placeholder_predictions_from_accuracy_metrics(
    spark, tmp_path
):
    responses = make_feed_responses(1) + make_feed_responses(2, level=20.0)
    for row in responses[6:]:
        row["body"] = (
            row["body"]
            .replace("windspeed", "gusts")
            .replace('"latitude": 1.0', '"latitude": -5.0')
        )
    responses[6]["body"] = responses[6]["body"].replace("-5.0", "95.0")
    input_dir = write_tables(tmp_path, sites=SITES[:2], feed_responses=responses)

    metrics = lake_jobs.dashboards_from_daily_run(spark, input_dir)
    overall_corr = np.corrcoef([10, 11, 20, 21], [0, 1, 0, 1])[0, 1]
    assert_same_rows(
        metrics.drop("bias", "mae", "rmse"),
        [
            ("all", "all", 4, 15.5, 21.0, None, None, overall_corr, 1.0, 2),
            ("day", str(day(1)), 2, 10.5, 11.0, None, None, 1.0, 1.0, 2),
            ("day", str(day(2)), 2, 20.5, 21.0, None, None, 1.0, None, 0),
            ("city", "Alder", 2, 15.0, 20.0, 1.0, 2.0, None, None, 1),
            ("city", "Birch", 2, 16.0, 21.0, -5.0, 2.0, None, None, 1),
        ],
    )
    for row in metrics.collect():
        assert (
            abs(row.bias) <= row.mae <= row.rmse + 1e-9 < 5
            if row.scored
            else row[-3:] == (None, None, None)
        )


@pytest.mark.parametrize(
    "query", [lake_jobs.dashboards_from_daily_run, lake_jobs.readings_from_raw_layer]
)
def test_empty_lake_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
