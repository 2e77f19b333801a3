"""Test helpers for building synthetic texts and small corpora."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}

# Synthetic edge cases: whitespace variants, NUL, non-Latin scripts, and case mappings that change string length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "a\x00b \x00 c\x1fd",
    "12 34.5 !!! ???",
    "İstanbul STRAßE ΟΔΟΣ ǅ e\u0301 \u0301x ﬁn",
    "no\u00a0break\u00a0  thin\u2009space \u2028 line\u0085next",
    "日本語のテキスト。句読点、あり「引用」 😀😀 🇫🇷",
    "it's  they're ,x .y z.\n\n\nEnd,, 'll ",
    "a <|endoftext|> b<|endoftext|>  <|startoftext|>. <|ENDOFTEXT|>",
    "x" * 3000,
]

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "cut",
    "turn",
    "text_hash",
    "size",
    "runs",
    "score",
    "length",
    "n_matching",
    "a.b",
)


def generate_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe da"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return create_df(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def evaluate_on_texts(
    spark: SparkSession, texts: Sequence[str | None], expression
) -> list:
    """Evaluate `expression` on each text and return the results in input order."""
    result_df = with_conflicting_columns(create_documents_df(spark, texts)).select(
        "doc_id", expression.alias("value")
    )
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()


def write_corpus(corpus_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def run_sql(corpus_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        return pa.table(connection.sql(statement))
