import hashlib
import os.path
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.repeated_spans import (
    RepeatSettings,
    find_repeated_spans,
    remove_repeated_spans,
)
from hazecast.llm.suffix_array import adjacent_common_prefixes, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def remove_spans_brute_force(texts, min_length):
    """Yield each text's repeated spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[i : i + min_length])
        for text in encoded
        for i in range(len(text) - min_length + 1)
    )
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[hash(text[i : i + min_length])] > 1:
                mask[i : i + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], kept_bytes


@settings(deadline=None, max_examples=300)
@given(
    marked=st.lists(
        st.tuples(st.sampled_from([0, 0, 1, 2, 255]), st.booleans()),
        min_size=8,
        max_size=80,
    ),
    depth=st.integers(1, 8),
)
def test_suffix_order_and_common_prefixes_match_naive_sort(marked, depth):
    text = bytes(byte for byte, _ in marked)
    starts = np.flatnonzero(
        [is_start for _, is_start in marked[: len(text) - depth + 1]]
    )
    order = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and prefixes == sorted(prefixes)
    lcp_lengths = adjacent_common_prefixes(np.frombuffer(text, np.uint8), order, depth)
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize(
    "rule",
    [RepeatSettings(), RepeatSettings(200, anchor_fragments=3), RepeatSettings(21, 5)],
)
def test_spans_match_brute_force_with_skewed_anchors(spark, tiny_tasks, rule):
    common_passage = generate_text(0, 60)
    excerpts = {
        seed: common_passage[seed % 7 : 190 + 3 * seed] for seed in range(1, 60)
    }
    texts = [
        f"{generate_text(seed, 30)} {excerpt}é{generate_text(seed + 99, 25)}"
        for seed, excerpt in excerpts.items()
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab " * 500,
        generate_text(70, 14_000) + common_passage + generate_text(71, 9000),
        generate_text(72, 50) * 2,
    ]
    actual_rows = (
        find_repeated_spans(create_documents_df(spark, texts), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.repeated_spans)), row.kept_bytes) for row in actual_rows
    ] == list(remove_spans_brute_force(texts, rule.length))


def test_repeated_span_must_reach_min_length_within_one_document(spark):
    too_short = generate_text(1, 60)[:199]
    exact_length = generate_text(2, 60)[:200]
    split_passage = generate_text(3, 90)[:300]
    texts = [
        f"1{too_short}2",
        f"3{too_short}4",
        f"5{exact_length}6",
        f"7{exact_length}8",
        split_passage[:150],
        split_passage[150:],
        split_passage,
    ]
    cleaned_rows = (
        remove_repeated_spans(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == [*texts[:2], "56", "78", *texts[4:]]


def test_removal_preserves_rows_columns_and_utf8_boundaries(spark):
    passage = generate_text(1, 60)
    duplicate_text = generate_text(2, 60)
    texts = [
        f"aé{passage}éb",
        f"cĩ{passage}èd",
        None,
        duplicate_text,
        duplicate_text,
        generate_text(3, 60),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [1, None, 2, 3, 3, 3])
    )
    cleaned_df = remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected_df = create_documents_df(
        spark, ["ab", "cd", None, "", "", texts[-1]], [1, None, 2, 3, 3, 3]
    )
    assert_same_rows(cleaned_df, with_conflicting_columns(expected_df))


def test_query_matches_brute_force(spark, corpus):
    rows = read_rows(corpus, "documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, remove_spans_brute_force([row["text"] for row in rows], 200)
    ):
        num_bytes = len((row["text"] or "").encode())
        expected.append(
            (
                row["doc_id"],
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, corpus), expected)
