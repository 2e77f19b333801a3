import json
import os
import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazecast.llm import queries
from hazecast.llm.cutting_stock import find_best_patterns, plan_bins
from hazecast.llm.packing import PackingSettings, assemble_sequences, pack_documents
from hazecast.llm.tokens import TOKENIZER_DIR_ENV_VAR, TokenizerFile, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    create_documents_df,
    read_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"aZéÀµß×\u0301Σ \n\t\x1f\u00a0\u3000.,7語",
    "  ",
    "'s",
    "<|endoftext|>",
]


def load_reference_encoder(name: str):
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name",
    [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER, "piece_bpe_32k.model"],
)
def test_splitting_at_safe_boundaries_preserves_tokens(name):
    tokenizer = TokenizerFile.read(name)
    reference_encode = load_reference_encoder(name)
    count = tokenizer.counter()
    encode = tokenizer.encoder()
    assert len(tokenizer.segments(pa.array([generate_text(1, 1000)]))[0]) == 1000

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        token_ids, bounds = encode(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, bounds[1:-1])] == list(
            map(reference_encode, texts)
        )
        assert count(pa.array(texts)).to_pylist() == np.diff(bounds).tolist()

    assert_matches_reference()


def test_tokenizer_with_prefix_space_is_not_splittable(tmp_path):
    config = json.loads(TokenizerFile.read(queries.PACKING_TOKENIZER).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert not TokenizerFile.read("prefixed.json", str(tmp_path)).splittable


def test_token_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000)]
    reference_encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    counts = evaluate_on_texts(
        spark,
        texts,
        count_tokens("text", TokenizerFile.read(queries.COUNTING_TOKENIZER)),
    )
    assert counts == [len(reference_encode(text or "")) for text in texts]


def test_token_count_query_matches_reference_tokenizer(spark, corpus):
    reference_encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    texts = {row["doc_id"]: row["text"] or "" for row in read_rows(corpus, "documents")}
    expected = [
        (doc_id, len(text.encode()), count := len(reference_encode(text)), count > 2048)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, corpus), expected)


@given(st.lists(st.floats(-1, 1), min_size=3, max_size=3))
def test_knapsack_finds_best_pattern_containing_each_size(prices):
    sizes = np.array([3, 5, 7])
    feasible_patterns = [
        counts for counts in product(range(7), repeat=3) if np.dot(counts, sizes) <= 20
    ]
    for size_index, pattern in enumerate(
        find_best_patterns(sizes, np.array(prices), 20)
    ):
        best_value = max(
            np.dot(counts, prices) for counts in feasible_patterns if counts[size_index]
        )
        assert (
            pattern[size_index]
            and pattern @ sizes <= 20
            and pattern @ prices == pytest.approx(best_value)
        )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 5), max_size=12
    )
)
def test_bin_plan_meets_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = plan_bins(sizes, demand, 40)
    assert all(0 < pattern @ sizes <= 40 and num_bins > 0 for pattern, num_bins in plan)
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()


def test_bin_plan_is_optimal_on_first_fit_decreasing_worst_case():
    plan = plan_bins(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert sum(num_bins for _, num_bins in plan) == 9000


def get_validated_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return the token count per sequence, asserting contiguous sequence IDs and offsets and no capacity overflow."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    sequence_lengths = []
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
        sequence_lengths.append(total)
    return sequence_lengths


def test_packing_query_includes_every_token_once_with_little_padding(spark, corpus):
    reference_encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    pieces = queries.packed_pieces(spark, corpus).collect()
    expected = []
    for row in read_rows(corpus, "documents"):
        token_ids = np.array([*reference_encode(row["text"] or ""), 1], "<u4")
        chunks = (
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
        expected += [
            (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks
        ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequence_lengths = get_validated_sequence_lengths(pieces, 2048)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048 + 2


def test_packing_round_trips_rows_with_null_and_duplicate_ids(spark, tiny_tasks):
    packing_settings = PackingSettings(capacity=100, end_id=50256, length_classes=16)
    reference_encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    texts = [
        *(generate_text(seed, seed % 30) for seed in range(80)),
        *["same"] * 200,
        None,
    ]
    doc_ids = [None, *range(1, 80), *[500] * 201]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    packed_df = pack_documents(
        docs_df, TokenizerFile.read(queries.PACKING_TOKENIZER), packing_settings
    )
    get_validated_sequence_lengths(packed_df.collect(), 100)
    unpacked = []
    for sequence in assemble_sequences(packed_df, packing_settings, pad_id=7).collect():
        *chunks, padding = np.split(sequence.input_ids, np.cumsum(sequence.lengths))
        num_tokens = sum(sequence.lengths)
        assert padding.tolist() == [7] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )
        unpacked += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    assert_same_rows(
        unpacked,
        [
            (doc_id, [*reference_encode(text or ""), 50256])
            for doc_id, text in zip(doc_ids, texts)
        ],
    )
