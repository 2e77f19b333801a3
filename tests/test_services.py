"""Tests for API polling and search export. HTTP services are stubbed, so no test opens a connection."""

import io
import json
import math
from pathlib import Path
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from hazecast import schemas
from hazecast.catalog import AIR
from hazecast.jobs.export import export_documents
from hazecast.jobs.ingest import ingest_feed, record_poll
from hazecast.plans import serving
from hazecast.sources import http
from hazecast.sources.http import HttpResponse, HttpClient
from hazecast.sources.lake import Lake, run_dates
from hazecast.sources.search import BulkFiles, SearchCluster, SearchError
from hazecast.sources.tables import Tables
from hazecast.sources.web import Poller
from hazecast.workspace import new_scratch_path
from tests.support import assert_same_rows, configured, day, create_df

SEARCH_URL = "http://search.example"


def test_client_retries_timeouts_and_returns_http_errors_as_responses(monkeypatch):
    timeouts = []
    errors = [HTTPError("", 404, "", {}, io.BytesIO(b"gone")), TimeoutError()]

    def fake_urlopen(request, timeout):
        timeouts.append(timeout)
        raise errors.pop()

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    client = HttpClient(timeout_seconds=3.0, retries=5, first_pause_seconds=0)
    assert client.send("GET", "https://air.example") == HttpResponse(404, "gone")
    assert timeouts == [3.0, 3.0]


def test_poll_runs_once_and_records_all_responses_and_failures(spark, tmp_path):
    request_log = tmp_path / "asked"

    def fake_transport(request, timeout_seconds):
        with open(request_log, "a") as log:
            log.write(f"{request.full_url}\n")
        if "latitude=2.0" in request.full_url:
            raise TimeoutError
        return (
            HttpResponse(404, "")
            if "latitude=3.0" in request.full_url
            else HttpResponse(200, '{"current": {"pm2_5": 5}}')
        )

    lake = Lake(spark, str(tmp_path / "lake"))
    site_rows = [
        (1, "A", 1.0, 0.0),
        (2, "B", 2.0, 0.0),
        (3, "C", 3.0, 0.0),
        (4, "D", None, 0.0),
    ]
    sites = create_df(spark, schemas.SITES, site_rows)
    poller = Poller(
        [AIR],
        HttpClient(retries=1, first_pause_seconds=0, transport=fake_transport),
        tasks=2,
    )

    responses = record_poll(lake, sites, [day(1)], poller)

    assert ingest_feed(lake, AIR, sites, responses, [day(1)]) == (1, 3)
    failed_polls = (
        lake.table(AIR.failed_polls).read().select("site_id", "reason", "status")
    )
    assert_same_rows(
        failed_polls,
        [(2, "timeout", None), (3, "bad_status", 404), (4, "not_polled", None)],
    )
    url_template = "https://air.example/v1/air-quality?latitude={}.0&longitude=0.0&current=pm10,pm2_5"
    assert sorted(request_log.read_text().split()) == [
        url_template.format(lat) for lat in (1, 2, 2, 3)
    ]
    with pytest.raises(ValueError, match="one run date"):
        record_poll(lake, sites, [day(1), day(2)], poller)


def expected_document(row: dict) -> dict:
    document = {name: row[name] for name in schemas.COMBINED.names if name != "ds"}
    document |= {
        name: None
        for name, value in document.items()
        if isinstance(value, float) and not math.isfinite(value)
    }
    if document["timestamp_utc"]:
        document["timestamp_utc"] = (
            document["timestamp_utc"].replace(tzinfo=None).isoformat()
        )
    if None not in (document["latitude"], document["longitude"]):
        document["location"] = {
            "lat": document["latitude"],
            "lon": document["longitude"],
        }
    return document


def test_exports_one_matching_document_per_scored_row(spark, data_dir):
    archive = pq.read_table(f"{data_dir}/scored_archive.parquet").to_pylist()
    expected = {row["row_id"]: (row["ds"], expected_document(row)) for row in archive}
    exported = serving.export_search_documents(spark, data_dir).collect()
    assert len(exported) == len(archive)
    assert {
        row.row_id: (row.ds, json.loads(row.document)) for row in exported
    } == expected
    for row in exported:
        document = expected[row.row_id][1]
        field_values = [
            document[name]
            for name in ("city_name", "value", "pm10", "prediction", "timestamp_utc")
        ]
        coordinates = [
            document.get("location", {}).get(axis) for axis in ("lat", "lon")
        ]
        assert list(row[2:-1]) == [*field_values, *coordinates, len(document)]


def test_export_is_idempotent_and_preserves_existing_mapping(
    spark, awkward_dir, tmp_path
):
    archive = Tables(spark, awkward_dir).read("scored_archive")
    target = BulkFiles(spark, str(tmp_path), "smog")
    mapping_path = tmp_path / "smog/mapping.json"
    assert export_documents(archive, target, run_dates(archive)) == archive.count()
    assert json.loads(mapping_path.read_text())["mappings"]["properties"][
        "location"
    ] == {"type": "geo_point"}

    mapping_path.write_text("{}")
    export_documents(archive, target, run_dates(archive))

    assert mapping_path.read_text() == "{}"
    lines = [
        line
        for path in tmp_path.glob("smog/ds=*/*.txt")
        for line in path.read_bytes().splitlines()
    ]
    actions = [json.loads(line)["index"] for line in lines[::2]]
    assert {action["_index"] for action in actions} == {"smog"}
    assert len({action["_id"] for action in actions}) == len(actions) == archive.count()


def test_bulk_files_round_trip_with_small_input_splits(spark, tmp_path):
    documents = create_df(
        spark,
        "ds date, doc_id string, document string",
        [(day(1), f'"{n}', "{}") for n in range(60)],
    )
    target = BulkFiles(spark, str(tmp_path))
    target.load(documents.coalesce(1), [day(1)])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        assert_same_rows(target.read(), documents)


def test_cluster_load_sends_batches_and_retries_only_throttled_documents(
    spark, tmp_path
):
    def fake_transport(request, timeout_seconds):
        assert (
            timeout_seconds == 30
            and request.get_header("Content-type") == "application/x-ndjson"
        )
        doc_ids = [
            json.loads(line)["index"]["_id"] for line in request.data.splitlines()[::2]
        ]
        assert len(doc_ids) <= 4
        statuses = []
        for doc_id in doc_ids:
            attempt_log = Path(tmp_path, doc_id)
            statuses.append(
                400
                if doc_id == "bad"
                else 429 if doc_id == "busy" and not attempt_log.exists() else 201
            )
            with open(attempt_log, "a") as log:
                log.write("x")
        return HttpResponse(
            200,
            json.dumps(
                {"items": [{"index": {"status": status}} for status in statuses]}
            ),
        )

    doc_ids = ["busy", "bad", *"abcdefgh"]
    documents = create_df(
        spark,
        "ds date, doc_id string, document string",
        [(day(1), doc_id, "{}") for doc_id in doc_ids],
    )
    client = HttpClient(retries=10, first_pause_seconds=0, transport=fake_transport)
    target = SearchCluster(
        spark,
        SEARCH_URL,
        new_scratch_path(spark, "search"),
        client=client,
        batch_characters=200,
    )

    with pytest.raises(SearchError, match="refused 1 "):
        target.load(documents.coalesce(1), [day(1)])
    assert_same_rows(target.refusals.read(), [(day(1), "bad", "index", 400)])
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        **dict.fromkeys(doc_ids, "x"),
        "busy": "xx",
    }


def test_load_fails_after_ten_retries_when_cluster_is_unreachable(spark):
    request_methods = []

    def failing_transport(request, timeout_seconds):
        request_methods.append(request.method)
        raise ConnectionRefusedError

    assert (SearchCluster.client.timeout_seconds, SearchCluster.client.retries) == (
        30,
        10,
    )
    client = HttpClient(retries=10, first_pause_seconds=0, transport=failing_transport)
    target = SearchCluster(
        spark, SEARCH_URL, new_scratch_path(spark, "search"), client=client
    )
    with pytest.raises(SearchError):
        target.ensure_mapping()
    assert request_methods == ["HEAD"] * 11
    with pytest.raises(Exception, match="Cannot load a batch"):
        target.load(
            create_df(
                spark, "ds date, doc_id string, document string", [(day(1), "a", "{}")]
            ),
            [day(1)],
        )


@pytest.mark.parametrize("status, methods", [(200, ["HEAD"]), (404, ["HEAD", "PUT"])])
def test_index_is_created_only_if_absent(spark, status, methods):
    request_methods = []

    def fake_transport(request, timeout_seconds):
        request_methods.append(request.method)
        return HttpResponse(status if request.method == "HEAD" else 200, "")

    SearchCluster(
        spark, SEARCH_URL, "unused", client=HttpClient(transport=fake_transport)
    ).ensure_mapping()
    assert request_methods == methods
