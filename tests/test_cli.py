"""End-to-end CLI tests, from argument parsing to the data written to the lake."""

import json
from pathlib import Path

import pytest

from hazecast import cli
from hazecast.catalog import AIR, PREDICTIONS
from hazecast.jobs.upkeep import air_history
from hazecast.plans import sql
from hazecast.sources.lake import Lake
from hazecast.sources.search import BulkFiles
from hazecast.streaming.scoring import live_predictions
from tests.support import (
    make_feed_responses,
    assert_same_rows,
    day,
    run_sql,
    write_tables,
)


def run(command: str) -> None:
    cli.main(command.split())


def test_stage_commands_export_same_documents_as_daily_command(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_responses=make_feed_responses(1) + make_feed_responses(2)
    )
    sites_path = tmp_path / "sites.csv"
    sites_path.write_text('site_id,name,lat,lon\n0,Alder,1,2\n1,"Birch, ""Old""",3,4\n')
    days_arg = "--days 2026-03-01..2026-03-02"
    source_args = f"--sites {sites_path} --responses {data_dir}/feed_responses.parquet"

    run(f"daily --lake {tmp_path}/whole {days_arg} {source_args} --target {tmp_path}/a")
    for command in (
        f"ingest {source_args}",
        "format",
        "combine",
        f"export --target {tmp_path}/b",
    ):
        run(f"{command} --lake {tmp_path}/staged {days_arg}")

    daily_df, staged_df = (
        BulkFiles(spark, f"{tmp_path}/{name}").read() for name in "ab"
    )
    assert_same_rows(staged_df, daily_df)
    assert {json.loads(row.document)["city_name"] for row in daily_df.collect()} == {
        "Alder",
        'Birch, "Old"',
    }


def test_ingest_defaults_to_major_cities_without_site_catalog(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_responses=make_feed_responses(1))
    run(
        f"ingest --lake {tmp_path} --days 2026-03-01 --feed air --responses {data_dir}/feed_responses.parquet"
    )
    lake = Lake(spark, str(tmp_path))
    assert {
        json.loads(row.payload)["city_name"]
        for row in lake.table(AIR.raw).read().collect()
    } == {"Tokyo", "Delhi"}
    assert lake.table(AIR.failed_polls).read().count() == 28


def test_backfill_runs_in_place_with_custom_directory_names(spark, tmp_path):
    payloads_by_dir = {
        "dust": [{"city_name": "Alder", "current": {"pm2_5": 4}}],
        "sky": [
            {
                "city_name": "Alder",
                "current_weather": {"temperature": 1, "windspeed": 2},
            }
        ],
    }
    for dir_name, payloads in payloads_by_dir.items():
        Path(tmp_path, dir_name, "2026-03-01").mkdir(parents=True)
        Path(tmp_path, dir_name, "2026-03-01", "all.json").write_text(
            json.dumps(payloads)
        )

    folder_args = (
        "--folder data/raw/environment/air dust --folder data/raw/weather/meteo sky"
    )
    run(f"backfill --lake {tmp_path} {folder_args} --model linear")

    scored_df = (
        Lake(spark, str(tmp_path))
        .table(PREDICTIONS)
        .read()
        .select("ds", "city_name", "prediction")
    )
    assert_same_rows(scored_df, [(day(1), "Alder", 4.0)])


def test_forecast_and_stream_scoring_use_trained_models(spark, awkward_dir, tmp_path):
    for command in ("train", "forecast --days 2026-03-08", "stream score"):
        run(f"{command} --lake {tmp_path} --tables {awkward_dir}")

    forecast_rows = spark.read.parquet(
        f"{tmp_path}/data/combined/analytics/forecasts/ds=2026-03-08"
    ).collect()
    assert forecast_rows and all(0 < row.prediction < 70 for row in forecast_rows)
    expected = run_sql(awkward_dir, sql.load_statement("stream_score_weather"))
    assert_same_rows(live_predictions(Lake(spark, str(tmp_path))).read(), expected)


def test_merge_processes_only_requested_run_dates(spark, awkward_dir, tmp_path):
    run(f"merge --lake {tmp_path} --tables {awkward_dir} --days 2026-03-02")
    assert_same_rows(
        air_history(Lake(spark, str(tmp_path))).read().select("ds").distinct(),
        [(day(2),)],
    )


def test_named_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    run(f"query training_gate --tables {awkward_dir} --out {tmp_path}/gate")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/gate"),
        run_sql(awkward_dir, sql.load_statement("training_gate")),
    )


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert (
        "top_polluted_cities\n    The ten most polluted cities"
        in capsys.readouterr().out
    )


def test_polling_uses_public_endpoints_unless_overridden(spark, tmp_path, monkeypatch):
    def fake_record_poll(lake, sites, days, poller):
        raise InterruptedError(*(feed.endpoint for feed in poller.feeds))

    monkeypatch.setattr(cli, "record_poll", fake_record_poll)
    with pytest.raises(InterruptedError) as exc_info:
        run(f"ingest --lake {tmp_path} --air-endpoint https://air.example")
    assert exc_info.value.args == ("https://air.example", cli.PUBLIC_WEATHER_ENDPOINT)


def test_parses_day_ranges():
    assert cli.parse_days("2026-03-05,2026-03-01..2026-03-02,2026-03-02") == [
        day(1),
        day(2),
        day(5),
    ]
    assert len(cli.parse_days("today")) == 1
    with pytest.raises(ValueError):
        cli.parse_days("2026-03-05..2026-03-01")
