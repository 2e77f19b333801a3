"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
`run` writes each result as Parquet to the shared workspace before the next stage reads it. When run as a script,
`corpus_pipeline.py --tables IN --out OUT` persists each stage's output and resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast import workspace
from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.jaccard_join import drop_near_duplicates
from hazecast.llm.packing import pack_documents
from hazecast.llm.queries import PACKING_TOKENIZER
from hazecast.llm.repeated_spans import remove_repeated_spans
from hazecast.llm.tables import (
    interim_tables,
    materialize,
    read_table,
    repartition_if_small,
    write_if_absent,
)
from hazecast.llm.tokens import TokenizerFile
from hazecast.llm.toxicity import drop_toxic, fit_toxicity, sample_labelled_texts
from hazecast.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the `documents` and `labels` tables in `sf_dir`.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and all columns are preserved.
    No rows are dropped unless the labels contain both classes.
    """
    labelled_df = sample_labelled_texts(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(repartition_if_small(docs), fit_toxicity(labelled_df))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with five-word shingle similarity of at least 80%, keeping the lowest ID per group.

    Texts without words are kept, duplicate rows are collapsed to one, and all columns are preserved.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least 200 bytes and update `n_chars`.

    All rows are kept, even if their text becomes empty. Null texts remain null, and other columns are preserved.
    """
    return remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def filter_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table in `sf_dir`, even with some words substituted.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and all columns are preserved.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return chunks, each with its token IDs and position in a 2048-token sequence.

    Every row is packed; a null or empty text yields only the end token. Other columns are ignored.
    """
    return pack_documents(docs, TokenizerFile.read(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", filter_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", filter_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir` and return the packed chunks. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with interim_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))


def run_pipeline(spark: SparkSession, sf_dir: str, out: str) -> dict[str, str]:
    """Write each stage's output under `out` and return the paths keyed by stage name.

    Stages with completed output are skipped, so new input requires a new `out`.
    """
    docs = read_table(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        paths[name] = write_if_absent(
            spark, f"{out}/{name}", partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(paths[name])
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--tables", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, path in run_pipeline(spark, args.tables, args.out).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")
    workspace.cleanup_workspace(spark)


if __name__ == "__main__":
    main()
