"""Tests for daily snapshots, merged tables and intermediate storage."""

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast import files, schemas, workspace
from hazecast.catalog import Dataset
from hazecast.jobs import upkeep
from hazecast.plans import sql
from hazecast.sources.change_log import ChangeLog
from hazecast.sources.lake import OBJECT_STORES_SETTING, DailyTable, Lake, run_dates
from hazecast.sources.merged import MergedTable
from hazecast.sources.saved_models import current_version, new_version
from hazecast.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    configured,
    day,
    get_file_mtimes,
    create_df,
    run_sql,
    view,
)

SCHEMA = schemas.record(ds=schemas.DATE, name=schemas.STRING)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(
        spark, SCHEMA, [(day(day_number), name) for day_number, name in pairs]
    )


@pytest.fixture(params=["s3a", "file"], ids=["with renames", "without renames"])
def daily(spark, tmp_path, request):
    with configured(spark, {OBJECT_STORES_SETTING: request.param}):
        yield DailyTable(spark, str(tmp_path / "a table"), SCHEMA)


def test_history_reads_only_hive_style_and_plain_date_partitions(daily, rows):
    daily.replace(rows((2, "keyed"), (2, "keyed"), (9, "late")))
    rows((3, "bare")).drop("ds").write.parquet(f"{daily.path}/{day(3)}")
    # Synthetic invalid files: reading any of them would fail.
    for name in (
        f"{day(3)}/notes.txt",
        f"{day(1)}/early.parquet",
        "latest/x.parquet",
        "2026-02-31/x.parquet",
    ):
        Path(daily.path, name).parent.mkdir(exist_ok=True)
        Path(daily.path, name).write_text("junk")
    Path(daily.path, f"ds={day(4)}").mkdir()

    assert_same_rows(
        daily.history(day(2), day(8)), rows((2, "keyed"), (2, "keyed"), (3, "bare"))
    )
    assert daily.read([day(4), day(5)]).isEmpty()


def test_replace_clears_requested_partitions_without_new_rows_and_preserves_others(
    daily, rows
):
    daily.replace(rows((1, "old"), (2, "old"), (3, "kept")))
    rows((1, "stale")).drop("ds").write.parquet(f"{daily.path}/{day(1)}")
    mtimes_before = get_file_mtimes(f"{daily.path}/ds={day(3)}")

    assert daily.replace(rows((1, "new"), (3, "not asked for")), [day(1), day(2)]) == 1
    assert_same_rows(daily.read(), rows((1, "new"), (3, "kept")))
    assert get_file_mtimes(f"{daily.path}/ds={day(3)}") == mtimes_before


def test_failed_write_preserves_existing_partition(daily, rows):
    daily.replace(rows((1, "old")))
    with pytest.raises(PySparkException):
        daily.replace(
            daily.read().withColumn("name", F.raise_error("name").cast("string")),
            [day(1)],
        )
    assert_same_rows(daily.read(), rows((1, "old")))


def test_run_date_filter_prunes_partitions(daily, rows, capsys):
    daily.replace(rows((1, "a"), (2, "b")))
    daily.read().where(F.col("ds") == day(2)).explain("formatted")
    assert "PartitionFilters: [isnotnull(ds" in capsys.readouterr().out


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = MergedTable(spark, str(tmp_path), SCHEMA, "ds")
    table.merge(rows((1, "a"), (2, "b")), DataFrame.distinct)
    mtimes_before = get_file_mtimes(tmp_path / f"ds={day(1)}")
    table.merge(rows((2, "b"), (2, "c")), DataFrame.distinct)
    assert_same_rows(table.read(), rows((1, "a"), (2, "b"), (2, "c")))
    assert get_file_mtimes(tmp_path / f"ds={day(1)}") == mtimes_before


def test_merge_recovers_from_interrupted_partition_overwrite(spark, tmp_path, rows):
    class FailingMergedTable(MergedTable):
        def overwrite(self, merged_df):
            merged_df.limit(0).drop("ds").write.parquet(
                f"{self.path}/ds={day(1)}", mode="overwrite"
            )
            raise InterruptedError

    table = MergedTable(spark, str(tmp_path), SCHEMA, "ds")
    table.merge(rows((1, "a")), DataFrame.distinct)
    with pytest.raises(InterruptedError):
        FailingMergedTable(spark, table.path, SCHEMA, "ds").merge(
            rows((1, "b")), DataFrame.distinct
        )
    assert table.read().isEmpty()

    workspace.cleanup_workspace(spark)
    table.merge(rows((1, "b")), DataFrame.distinct)
    assert_same_rows(table.read(), rows((1, "a"), (1, "b")))


def test_change_log_applies_batches_exactly_once_and_compacts_despite_interruptions(
    spark, tmp_path, monkeypatch
):
    dataset = Dataset(
        "serving",
        "test",
        "totals",
        schemas.record(id=schemas.BIGINT, total=schemas.BIGINT),
    )
    lake = Lake(spark, str(tmp_path))
    original_write_text = files.write_text
    log = ChangeLog(
        lake,
        dataset,
        lambda df: df.groupBy("id").agg(F.sum("total").alias("total")),
        merged_at_once=3,
    )
    log.add(spark.range(50_000).withColumn("total", F.lit(1)), 0)
    mtimes_before = get_file_mtimes(tmp_path)
    attempted_paths = set()

    def fail_on_first_attempt(spark, path: str, text: str) -> None:
        if path not in attempted_paths:
            attempted_paths.add(path)
            raise InterruptedError
        original_write_text(spark, path, text)

    monkeypatch.setattr(files, "write_text", fail_on_first_attempt)
    for batch_id in sorted([*range(1, 8)] * 3):
        with suppress(InterruptedError):
            log.add(spark.range(2).withColumn("total", F.lit(1)), batch_id)

    assert_same_rows(log.read().groupBy("total").count(), [(1, 49_998), (8, 2)])
    assert (
        len(list(Path(lake.path(dataset)).iterdir())) <= 5
        and mtimes_before.items() < get_file_mtimes(tmp_path).items()
    )
    with pytest.raises(RuntimeError, match="another checkpoint"):
        log.add(log.read(), 0)


def test_append_skips_existing_ids_from_partially_written_batch(spark, tmp_path, rows):
    table = MergedTable(spark, str(tmp_path), SCHEMA, "ds")
    table.append_new(rows((1, "a")), "name")
    assert sorted(table.append_new(rows((1, "a"), (2, "b"), (2, "b")), "name")) == [
        str(day(1)),
        str(day(2)),
    ]
    assert_same_rows(table.read(), rows((1, "a"), (2, "b")))


def test_failed_model_save_keeps_previous_version_current(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert current_version(lake, "smog") is None
    with new_version(lake, "smog") as first_version:
        pass
    with pytest.raises(InterruptedError), new_version(lake, "smog"):
        raise InterruptedError
    assert current_version(lake, "smog") == first_version


def test_upsert_documents_is_order_independent_and_idempotent(spark, awkward_dir):
    lake = Lake.temporary(spark)
    archive_df = Tables(spark, awkward_dir).read("scored_archive")
    for predicate in ("row_id >= 0", "row_id < 0", "row_id >= 0"):
        upkeep.upsert_documents(lake, archive_df.where(predicate))
    expected = run_sql(awkward_dir, sql.load_statement("search_index_upsert"))
    assert_same_rows(
        upkeep.city_documents(lake).read().select(*expected.column_names), expected
    )


def test_merge_readings_is_order_independent_and_idempotent(spark, awkward_dir):
    lake = Lake.temporary(spark)
    air_df = Tables(spark, awkward_dir).air()
    days = run_dates(air_df)
    for batch in (days[5:], days[:5], days[3:7]):
        upkeep.merge_readings(lake, air_df, batch)
    expected = run_sql(awkward_dir, sql.load_statement("merge_late_readings"))
    assert_same_rows(
        upkeep.air_history(lake).read().select(*expected.column_names), expected
    )
    null_key_rows = view(
        awkward_dir,
        "(SELECT air_id FROM air WHERE city_name IS NULL OR timestamp_utc IS NULL)",
    )
    assert_same_rows(
        lake.table(upkeep.UNIDENTIFIED_AIR).read().select("air_id"), null_key_rows
    )


def test_compaction_is_idempotent(spark, awkward_dir):
    first_lake = Lake.temporary(spark)
    second_lake = Lake.temporary(spark)
    upkeep.compact(first_lake, Tables(spark, awkward_dir).read("scored_archive"))
    upkeep.compact(second_lake, first_lake.table(upkeep.COMPACTED).read())
    assert_same_rows(
        second_lake.table(upkeep.COMPACTED).read(),
        first_lake.table(upkeep.COMPACTED).read(),
    )


def test_materialize_writes_to_checkpoint_dir_and_cleanup_preserves_unrelated_files(
    spark,
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone else's").write_text("")
    data_files = [
        Path(uri.removeprefix("file://"))
        for uri in workspace.materialize(spark.range(3)).inputFiles()
    ]
    assert all(
        path.is_relative_to(checkpoint_dir) and path.exists() for path in data_files
    )
    workspace.cleanup_workspace(spark)
    assert (checkpoint_dir / "someone else's").exists() and not any(
        path.exists() for path in data_files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
