import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest

from hazecast.llm import queries
from hazecast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
    find_tile_candidates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    run_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def jaccard_join_brute_force(texts, settings):
    size = settings.shingle_words
    threshold = Fraction(str(settings.threshold))
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    adjacency = [
        [
            right_id
            for right_id, right in enumerate(shingle_sets)
            if left and len(left & right) >= threshold * len(left | right)
        ]
        for left in shingle_sets
    ]
    components = {}
    for root_id in range(len(texts)):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += adjacency[doc_id]
    degrees = [max(len(neighbours) - 1, 0) for neighbours in adjacency]
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(count: int) -> list[str]:
    """Generate clusters of near-duplicates by randomly editing earlier texts. All texts share a common suffix."""
    rng = random.Random(3)
    texts = [generate_words(seed, 20 + 15 * seed) for seed in range(5)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = generate_words(
            len(texts), rng.randrange(3)
        )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words + generate_words(99, 15)) for words in texts]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(4, 0.85, block_sets=7),
        JoinSettings(1, 0.6, orders=5, block_shingles=900),
    ],
)
def test_join_matches_brute_force(spark, tiny_tasks, settings):
    texts = [*generate_near_duplicates(250), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    assert_same_rows(
        jaccard_join(create_documents_df(spark, texts), settings),
        jaccard_join_brute_force(texts, settings),
    )


def test_template_variants_link_directly_transitively_or_not_at_all(spark):
    def make_variants(seed: int, num_unique_words: int) -> list[str]:
        suffixes = (
            " ".join(
                f"{seed}-{variant_id}-{word_id}" for word_id in range(num_unique_words)
            )
            for variant_id in range(30)
        )
        return [f"{generate_text(seed, 104)} {suffix}" for suffix in suffixes]

    texts = [
        *make_variants(1, 2),
        *make_variants(2, 20),
        generate_text(2, 104),
        *make_variants(3, 20),
        *make_variants(3, 20)[:2],
    ]
    expected = jaccard_join_brute_force(texts, JoinSettings())
    assert len({component for _, _, component, _ in expected}) == 32
    assert_same_rows(jaccard_join(create_documents_df(spark, texts)), expected)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [" ".join(f"w{i}" for i in range(size)) for size in (100, 85, 73, 62)]
    joined_df = jaccard_join(
        create_documents_df(spark, texts), JoinSettings(shingle_words=1, threshold=0.85)
    )
    assert to_sorted_rows(joined_df) == [
        (0, 100, 0, 1),
        (1, 85, 0, 2),
        (2, 73, 0, 1),
        (3, 62, 3, 0),
    ]


def test_additional_orderings_prune_candidates():
    shingle_sets = [[0, *range(100 * i + 1, 100 * i + 100)] for i in range(20)]
    rows = [
        dict(
            size=100,
            block=0,
            low=0,
            high=0,
            prefix=21,
            shingles=shingles,
            frequencies=[2] * 100,
        )
        for shingles in shingle_sets
    ]
    tile = pa.RecordBatch.from_pylist(rows)
    assert find_tile_candidates(tile, JoinSettings(orders=1)).sum() == 190
    assert find_tile_candidates(tile, JoinSettings(orders=3)).sum() == 0


def test_rows_with_null_or_duplicate_ids_are_matched_by_text(spark):
    text_a, text_b, text_c = (generate_text(seed, 104) for seed in range(3))
    docs_df = create_documents_df(
        spark,
        [text_a, text_a, text_b, text_b + " more", text_c, text_a],
        [5, 5, 5, -1, None, None],
    )
    expected = [
        *[(5, 100, 5, 2)] * 2,
        (5, 100, -1, 1),
        (-1, 101, -1, 1),
        (None, 100, None, 0),
        (None, 100, 5, 2),
    ]
    assert_same_rows(jaccard_join(with_conflicting_columns(docs_df)), expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 100)
    texts = [text + " end", text, text, None, "", "other"]
    doc_ids = [9, 4, 4, 1, 2, None]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, docs_df.where("doc_id IS DISTINCT FROM 9").distinct()
    )


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(corpus, queries.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(queries.near_duplicate_components(spark, corpus), expected)
