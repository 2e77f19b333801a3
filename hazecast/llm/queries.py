"""Named queries over a directory containing the `documents`, `labels`, `benchmark` and `pages` tables.

Each query applies one operator to a whole table and returns row-level results. Where a result can be expressed in
DuckDB, the reference SQL used by the tests follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import toxicity
from hazecast.llm.batches import text_or_empty
from hazecast.llm.decontamination import flag_contaminated
from hazecast.llm.jaccard_join import JoinSettings, jaccard_join
from hazecast.llm.language_id import fit_language_id
from hazecast.llm.licenses import scan_licenses
from hazecast.llm.packing import chunk_documents, assign_chunks_to_sequences
from hazecast.llm.repeated_spans import find_repeated_spans
from hazecast.llm.tables import read_table, repartition_if_small
from hazecast.llm.tokens import TokenizerFile, count_tokens
from hazecast.llm.url_filter import (
    ALLOW,
    BLOCK,
    NON_TEXT_RULES,
    evaluate_url_rules,
    site_rule,
    url_host,
    url_path,
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

SITE_RULES = (
    site_rule(ALLOW, "com"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` maps to the given fold. Null IDs belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        _read_documents(spark, sf_dir), JoinSettings(shingle_words=4, threshold=0.85)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, falling back to a `glob` for non-text URLs."""
    evaluation = evaluate_url_rules("url", SITE_RULES, NON_TEXT_RULES).alias("judged")
    pages_df = read_table(spark, sf_dir, "pages").select("page_id", "url", evaluation)
    return pages_df.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.when(F.col("judged.rule_set") == 0, F.col("judged.rule")).alias("rule"),
        "judged.verdict",
        F.when(F.col("judged.rule_set") == 1, F.col("judged.rule")).alias("glob"),
    )


URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
       coalesce(
           arg_max(verdict, length(site || prefix)),
           if(regexp_matches(path, '\.(exe|apk|iso|zip)$|/wp-admin/|/wp-login\.php$|/cgi-bin/'), 'block', 'allow')
       ) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's assignment and a checksum of its token IDs."""
    chunks_df = chunk_documents(
        _read_documents(spark, sf_dir), TokenizerFile.read(PACKING_TOKENIZER)
    )
    return assign_chunks_to_sequences(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    model = toxicity.fit_toxicity(
        toxicity.sample_labelled_texts(
            docs, read_table(spark, sf_dir, "labels").where(~held_out)
        )
    )
    scored_df = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all bytes covered by a repeated 200-byte substring, and summarize removed and kept bytes per document."""
    return find_repeated_spans(_read_documents(spark, sf_dir)).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document by the license phrases it contains (the base labels) and the license notices it matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    scanned_df = repartition_if_small(_read_documents(spark, sf_dir)).select(
        "doc_id", scan_licenses("text").alias("scan")
    )
    phrases = F.col("scan.phrases")
    matches = F.concat("scan.phrases", "scan.notices")
    return scanned_df.select(
        "doc_id",
        "scan.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


LICENSE_PHRASES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
           ('reserved', ['all', 'rights', 'reserved'])
), places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS start
    FROM worded JOIN phrases ON list_contains(words, phrase[1])
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    prediction = fit_language_id(docs.where(~held_out)).identify("text").alias("found")
    predictions_df = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), prediction
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed `TOKEN_LIMIT`."""
    token_count = count_tokens("text", TokenizerFile.read(COUNTING_TOKENIZER)).alias(
        "n_tokens"
    )
    counts_df = repartition_if_small(_read_documents(spark, sf_dir)).select(
        "doc_id", _text_bytes().alias("n_bytes"), token_count
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that match 12 out of 15 consecutive words of a benchmark item."""
    return flag_contaminated(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).drop("text")
