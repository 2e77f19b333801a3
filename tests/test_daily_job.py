"""Tests for the batch jobs: parity with plain Python implementations, reruns, restarts and quarantining."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.catalog import AIR, PREDICTIONS, WEATHER
from hazecast.jobs.daily import DailyJob, backfill
from hazecast.jobs.dashboards import refresh_dashboards
from hazecast.jobs.formatting import format_feed
from hazecast.jobs.ingest import ingest_feed
from hazecast.models.prediction import LINEAR
from hazecast.operators.serving import to_documents
from hazecast.plans import lake_jobs
from hazecast.sources.http import HttpResponse, HttpClient
from hazecast.sources.lake import Lake
from hazecast.sources.raw import read_payloads_with_inferred_schema
from hazecast.sources.search import BulkFiles, SearchCluster, SearchError
from hazecast.sources.tables import Tables
from tests.numpy_models import assert_valid_daily_forest_predictions
from tests.support import (
    make_feed_responses,
    assert_same_rows,
    day,
    get_file_mtimes,
    create_df,
    to_sorted_rows,
    view,
)

SITES = [
    dict(site_id=site_id, name=name, lat=1.0, lon=2.0)
    for site_id, name in enumerate(["Alder", "Birch", "Birch"])
]


@pytest.fixture
def job(spark, tmp_path) -> DailyJob:
    responses_df = create_df(
        spark, schemas.FEED_RESPONSES, make_feed_responses(1) + make_feed_responses(2)
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    target = BulkFiles(spark, str(tmp_path / "export"))
    return DailyJob(
        lake,
        target,
        create_df(spark, schemas.SITES, SITES),
        lambda days: responses_df,
        LINEAR,
    )


def extract_number(value, *path: str) -> float | None:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return float(value) if type(value) in (int, float) else None


def expected_raw_payloads(data_dir: str, feed: str) -> list[tuple]:
    site_names = {
        site["site_id"]: site["name"]
        for site in pq.read_table(f"{data_dir}/sites.parquet").to_pylist()
    }
    responses = pq.read_table(f"{data_dir}/feed_responses.parquet").to_pylist()
    responses.sort(key=lambda row: (row["fetched_at"], row["response_id"]))
    latest_responses = {
        (row["ds"], row["site_id"]): row for row in responses if row["feed"] == feed
    }
    payloads = []
    for (ds, site_id), row in latest_responses.items():
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            continue
        if site_id in site_names and row["status"] == 200 and isinstance(body, dict):
            payloads.append((ds, {**body, "city_name": site_names[site_id]}))
    return payloads


@pytest.mark.parametrize(
    "feed, query",
    [(AIR, lake_jobs.ingest_air_quality), (WEATHER, lake_jobs.ingest_weather)],
)
def test_ingest_writes_full_payloads_tagged_with_city_name(
    spark, data_dir, feed, query
):
    expected = [
        (
            ds,
            payload["city_name"],
            ",".join(sorted(payload)),
            *(
                extract_number(payload, feed.block, measure)
                for measure in feed.measures
            ),
            json.dumps(payload, sort_keys=True),
        )
        for ds, payload in expected_raw_payloads(data_dir, feed.name)
    ]
    actual = query(spark, data_dir).collect()
    assert_same_rows(
        [
            (*row[:-1], json.dumps(json.loads(row.payload), sort_keys=True))
            for row in actual
        ],
        expected,
    )
    for row in actual:
        assert [
            key for key, _ in json.loads(row.payload, object_pairs_hook=list)
        ].count("city_name") == 1


def test_daily_run_exports_all_eligible_pairs(spark, data_dir):
    weather_payloads = expected_raw_payloads(data_dir, "weather")
    pairs = []
    for ds, air in expected_raw_payloads(data_dir, "air"):
        has_location = None not in (
            extract_number(air, "latitude"),
            extract_number(air, "longitude"),
        )
        for weather_ds, weather in weather_payloads:
            if (ds, air["city_name"]) == (weather_ds, weather["city_name"]) and air[
                "city_name"
            ] is not None:
                features = [
                    extract_number(weather, "current_weather", measure)
                    for measure in WEATHER.measures
                ]
                pairs.append(
                    (
                        ds,
                        air["city_name"],
                        extract_number(air, "current", "pm2_5"),
                        *features,
                        has_location,
                    )
                )
    trained_days = {pair[0] for pair in pairs if None not in pair}

    exported_df = lake_jobs.daily_run(spark, data_dir)
    expected = [
        pair for pair in pairs if None not in pair or pair[0] not in trained_days
    ]
    assert_same_rows(exported_df.drop("prediction"), expected)
    assert_valid_daily_forest_predictions(
        exported_df.toArrow().to_pandas(), least_pairs=200
    )


def test_backfill_scores_joined_pairs_from_raw_files(spark, data_dir):
    expected_sql = """(
        SELECT ds, city_name, a.value, a.pm10, w.temperature, w.windspeed
        FROM payloads a JOIN payloads w USING (ds, city_name)
        WHERE a.feed = 'air' AND w.feed = 'weather'
        QUALIFY a.value + w.temperature + w.windspeed IS NOT NULL
             OR count(a.value + w.temperature + w.windspeed) OVER (PARTITION BY ds) = 0)"""
    scored_df = lake_jobs.backfill_from_raw(spark, data_dir)
    assert_same_rows(scored_df.drop("prediction"), view(data_dir, expected_sql))
    assert_valid_daily_forest_predictions(
        scored_df.toArrow().to_pandas(), least_pairs=200
    )


def test_backfill_from_disk_matches_backfill_from_raw_files_table(
    spark, sample_dir, tmp_path
):
    for row in pq.read_table(f"{sample_dir}/raw_files.parquet").to_pylist():
        path = tmp_path / "files" / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"].encode())
    mtimes_before = get_file_mtimes(tmp_path / "files/data/raw")
    files_lake = Lake(spark, str(tmp_path / "files"))
    listing_lake = Lake(spark, str(tmp_path / "listing"))

    days = backfill(files_lake, algorithm=LINEAR)

    assert days == backfill(
        listing_lake, Tables(spark, sample_dir).read("raw_files"), LINEAR
    )
    for dataset in (AIR.formatted, WEATHER.formatted, PREDICTIONS):
        assert files_lake.table(dataset).days() == days
        assert_same_rows(
            files_lake.table(dataset).read(), listing_lake.table(dataset).read()
        )
    assert get_file_mtimes(tmp_path / "files/data/raw") == mtimes_before


def test_malformed_records_are_quarantined_without_affecting_valid_records(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    raw_dir = Path(lake.path(AIR.raw), str(day(1)))
    raw_dir.mkdir(parents=True)
    # The malformed inputs are synthetic test data.
    (raw_dir / "mixed.json").write_text(
        '[\n{"city_name": "Alder", "current": {"pm2_5": "7", "pm10": 8}},\n42]'
    )
    (raw_dir / "cut.json").write_text('[{"city_name": "Bi')
    (raw_dir / "none.json").write_text("[]")
    (raw_dir / "unfinished.json.tmp").write_text('[{"city_name": "Ghost"}]')
    (raw_dir / "lines.jsonl").write_text('{"city_name": "Cedar"}\n{oops\n')

    assert format_feed(lake, AIR, [day(1)]) == (2, 3)
    formatted_df = lake.table(AIR.formatted).read().select("city_name", "value", "pm10")
    assert_same_rows(formatted_df, [("Alder", None, 8.0), ("Cedar", None, None)])
    rejected_df = lake.table(AIR.rejected).read().select("fault", "content")
    assert_same_rows(
        rejected_df,
        [
            ("not_object", "42"),
            ("unreadable", '[{"city_name": "Bi'),
            ("unreadable", "{oops"),
        ],
    )


def test_ingest_without_successful_responses_clears_partition_and_records_failures(
    spark, job
):
    assert ingest_feed(
        job.lake, AIR, job.sites, job.fetch_responses([]), [day(1), day(2)]
    ) == (6, 0)
    outage_df = create_df(
        spark, schemas.FEED_RESPONSES, make_feed_responses(1, status=503)[:-2]
    )

    assert ingest_feed(job.lake, AIR, job.sites, outage_df, [day(1)]) == (0, 3)
    assert_same_rows(job.lake.table(AIR.raw).read().select("ds"), [(day(2),)] * 3)
    failed_df = job.lake.table(AIR.failed_polls).read().select("site_id", "reason")
    assert_same_rows(
        failed_df, [(0, "bad_status"), (1, "bad_status"), (2, "not_polled")]
    )


def test_rerun_overwrites_only_its_partition_and_preserves_document_ids(
    spark, job, tmp_path
):
    assert job.run([day(1), day(2)]) == {
        "ingest": 12,
        "format": 12,
        "combine": 10,
        "export": 10,
    }
    doc_ids = to_sorted_rows(job.target.read().select("doc_id"))
    second_day_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if str(day(2)) in str(path)
    }

    revised_df = create_df(
        spark, schemas.FEED_RESPONSES, make_feed_responses(1, level=70.0)
    )
    replace(job, fetch_responses=lambda days: revised_df, run_id="rerun").run([day(1)])

    assert (
        to_sorted_rows(job.target.read().select("doc_id")) == doc_ids
        and len(set(doc_ids)) == 10
    )
    daily_min_df = job.lake.table(PREDICTIONS).read().groupBy("ds").agg(F.min("value"))
    assert_same_rows(daily_min_df, [(day(1), 70.0), (day(2), 10.0)])
    assert second_day_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_restart_skips_completed_stages_and_retries_failed_stage(spark, job):
    class FailingBulkFiles(BulkFiles):
        def load(self, documents, days):
            super().load(documents.limit(1), days[:1])
            return super().load(
                documents.withColumn("document", F.raise_error(F.col("doc_id"))), days
            )

    days = [day(1), day(2)]
    assert list(job.run(days, until="format")) == ["ingest", "format"]
    mtimes_before = get_file_mtimes(f"{job.lake.root}/data")
    with pytest.raises(PySparkException):
        replace(job, target=FailingBulkFiles(spark, job.target.folder)).run(days)
    assert job.finished_days("combine") == set(days) and not job.finished_days("export")

    assert job.run(days) == {"export": 10}
    assert job.run(days) == {}
    assert job.target.read().count() == 10
    assert mtimes_before.items() <= get_file_mtimes(f"{job.lake.root}/data").items()


def make_fake_search_cluster(
    spark, output_dir: Path, index_status: int
) -> SearchCluster:
    """Build a target whose fake transport returns `index_status` for index actions and writes a file per action."""

    def transport(request, timeout_seconds):
        items = []
        for line in map(json.loads, (request.data or b"").splitlines()):
            for action in line.keys() & {"index", "delete"}:
                Path(output_dir, f"{action}-{line[action]['_id']}").touch()
                items.append(
                    {action: {"status": index_status if action == "index" else 404}}
                )
        return HttpResponse(200, json.dumps({"items": items}))

    return SearchCluster(
        spark,
        "http://search.example",
        str(output_dir),
        client=HttpClient(transport=transport),
    )


def test_rejected_export_stays_incomplete_and_rerun_deletes_stale_documents(
    spark, job, tmp_path
):
    days = [day(1), day(2)]
    with pytest.raises(SearchError):
        replace(job, target=make_fake_search_cluster(spark, tmp_path, 403)).run(days)
    job = replace(job, target=make_fake_search_cluster(spark, tmp_path, 201))
    assert not job.finished_days("export") and job.target.refusals.read().count() == 10
    assert job.run(days) == {"export": 10} and job.target.refusals.read().isEmpty()
    assert not list(tmp_path.glob("delete-*"))

    birch_docs = to_documents(
        job.lake.table(PREDICTIONS).read([day(1)]).where("city_name = 'Birch'")
    ).collect()
    assert (
        replace(job, sites=job.sites.where("name = 'Alder'"), run_id="rerun").run(
            [day(1)]
        )["export"]
        == 1
    )
    assert {path.name for path in tmp_path.glob("delete-*")} == {
        f"delete-{row.doc_id}" for row in birch_docs
    }


def test_reads_payloads_with_inferred_schema(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    raw_dir = Path(lake.path(AIR.raw), str(day(1)))
    raw_dir.mkdir(parents=True)
    (raw_dir / "old.json").write_text('[\n{"city_name": "Alder", "value": 1.5}\n]')
    (raw_dir / "new.jsonl").write_text(
        '{"city_name": "Birch", "elevation": 7}\n{"city_name": "Cedar"}\n'
    )

    payloads_df = read_payloads_with_inferred_schema(lake, AIR, day(1)).select(
        "city_name", "value", "elevation"
    )
    assert_same_rows(
        payloads_df, [("Alder", 1.5, None), ("Birch", None, 7), ("Cedar", None, None)]
    )
    assert read_payloads_with_inferred_schema(lake, AIR, day(2)).isEmpty()


def test_dashboards_aggregate_daily_job_output(job):
    job.run([day(1), day(2)], until="combine")
    tables = refresh_dashboards(job.lake, [day(1), day(2)])

    cities_df = (
        tables["pollution_map"]
        .read()
        .select("ds", "city_name", "readings", "mean_value", "location_lat")
    )
    assert_same_rows(
        cities_df, [(day(2), "Alder", 2, 10.0, 1.0), (day(2), "Birch", 8, 11.5, 1.0)]
    )
    assert tables["accuracy"].read().where("scope = 'all'").first().row_count == 10
    assert [
        tables[name].read().count() for name in ("correlations", "calibration")
    ] == [8, 10]
