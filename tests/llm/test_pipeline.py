import pytest

import corpus_pipeline
from hazecast.llm.tables import materialize, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_file_mtimes, create_df

PASSAGE = generate_text(500, 60)
LEAK = generate_text(501, 25)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus and return its path.

    Documents 0-19 are toxic, 21 and 22 are exact and near duplicates of 20,
    30 and 31 share a passage, and 40 contains a benchmark item.
    """
    texts = [generate_text(seed, 120) for seed in range(60)]
    texts[:20] = [
        f"{text} buffoon. {generate_text(seed + 100, 9)} blockhead."
        for seed, text in enumerate(texts[:20])
    ]
    texts[21:23] = texts[20], f"{texts[20]} ending"
    texts[30:32] = f"{texts[30]}1{PASSAGE}2", f"{texts[31]}3{PASSAGE}4"
    texts[40] += f" {LEAK}"
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            dict(doc_id=doc_id, text=text, lang="xx", n_chars=len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[dict(doc_id=doc_id, toxic=int(doc_id < 20)) for doc_id in range(5, 60)],
        benchmark=[dict(item_id=0, text=LEAK)],
    )


def test_each_stage_removes_only_targeted_content(spark, planted):
    docs_df, dropped_ids = read_table(spark, planted, "documents"), {}
    original_rows = rows_before = {row.doc_id: row for row in docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == read_table(spark, planted, "documents").dtypes
        rows_after = {row.doc_id: row for row in docs_df.collect()}
        dropped_ids[name], rows_before = (
            sorted(rows_before.keys() - rows_after.keys()),
            rows_after,
        )
    assert dropped_ids == dict(
        toxicity=list(range(20)),
        near_duplicates=[21, 22],
        repeated_passages=[],
        decontamination=[40],
    )
    for doc_id, row in rows_after.items():
        assert row.text == original_rows[doc_id].text.replace(
            PASSAGE, ""
        ) and row.n_chars == len(row.text)
    pieces = corpus_pipeline.run(spark, planted).collect()
    assert sorted(piece.doc_id for piece in pieces) == sorted(rows_after)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_duplicate_rows_and_conflicting_columns(
    spark, planted, name, stage
):
    rows = [
        dict(doc_id=doc_id or None, text=text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(7, 100_000)])
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], [*rows, rows[3]])
    )
    result_df = materialize(stage(spark, docs_df, planted))
    if name == "packing":
        assert result_df.where("start = 0").count() == len(rows) + 1
    else:
        assert result_df.columns == docs_df.columns and result_df.count() == len(
            rows
        ) + (name != "near_duplicates")


def test_pipeline_resumes_after_last_completed_stage(
    spark, planted, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition: str):
        return lambda spark, docs_df, tables_dir: docs_df.where(condition)

    def make_stages(second_condition: str) -> list[tuple]:
        return [
            ("even", make_filter_stage("doc_id % 2 = 0")),
            ("low", make_filter_stage(second_condition)),
        ]

    argv = ["--tables", planted, "--out", str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        make_stages("assert_true(doc_id < 50, 'stopped halfway') IS NULL"),
    )
    with pytest.raises(Exception, match="stopped halfway"):
        corpus_pipeline.main(argv)
    (tmp_path / "low/attempt-0").mkdir(parents=True, exist_ok=True)
    (tmp_path / "low/attempt-0/part-0.parquet").write_text(
        "A half-written file, made up for the test."
    )
    mtimes_before = get_file_mtimes(tmp_path)

    monkeypatch.setattr(corpus_pipeline, "STAGES", make_stages("doc_id < 50"))
    corpus_pipeline.main(argv)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    expected_output = [
        f"even: 30 rows in {tmp_path}/even/attempt-0",
        f"low: 25 rows in {tmp_path}/low/attempt-1",
    ]
    assert capsys.readouterr().out.splitlines() == expected_output


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
