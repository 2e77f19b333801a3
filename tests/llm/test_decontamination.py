import random

import pytest

from hazecast.llm import decontamination, queries
from hazecast.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    create_documents_df,
    generate_words,
    read_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_sorted_rows


def has_overlap_brute_force(doc_words, item_words):
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if (
            sum(matches)
            >= min(12, len(item_words))
            <= max(sum(matches[i : i + 15]) for i in range(len(item_words)))
        ):
            return True
    return False


@pytest.mark.parametrize(
    ("filter_bits", "seed_places"), [(2**28, 16), (64, 16), (2**28, 0)]
)
def test_overlaps_match_brute_force_with_saturated_filter_or_extended_seeds(
    spark, monkeypatch, filter_bits, seed_places
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [
        generate_words(seed, size) for seed, size in enumerate((7, 12, 15, 16, 30))
    ]
    texts = []
    for seed in range(100, 400):
        passage = [
            word if rng.random() < 0.85 else "changed" for word in rng.choice(items)
        ]
        prefix, suffix = (generate_words(seed, rng.randrange(3)) for _ in range(2))
        texts.append(prefix + passage[rng.choice([0, 0, 2]) :] + suffix)
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items))
    )
    overlaps_df = find_overlaps(
        create_documents_df(spark, list(map(" ".join, texts))),
        benchmark_df,
        OverlapRule(seed_places=seed_places),
    )
    expected = [
        (doc_id, item_id)
        for doc_id in range(300)
        for item_id in range(5)
        if has_overlap_brute_force(texts[doc_id], items[item_id])
    ]
    assert 80 < len(expected) < 220
    assert_same_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    def make_unique_words(prefix: str, size: int) -> list[str]:
        return [f"{prefix}x{i}" for i in range(size)]

    def alignments_spy(candidates_df, items, hits_df):
        pair_counts.append(hits_df.select("doc_id", "item").distinct().count())
        return original_alignments(candidates_df, items, hits_df)

    phrase = generate_words(1, 11)
    original_alignments = decontamination._alignments
    pair_counts = []
    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    items = [
        make_unique_words(f"lead{i}", i % 6) + phrase + make_unique_words(f"item{i}", 9)
        for i in range(60)
    ]
    texts = [
        make_unique_words(f"start{i}", i % 5)
        + phrase
        + make_unique_words(f"text{i}", 5)
        for i in range(60)
    ]
    # Boundary cases: the twelfth matching word is last in the window, just outside it, and first in the window.
    texts[:3] = (
        [*phrase, *"abc", "item7x3"],
        [*phrase, *"abcd", "item8x4"],
        ["lead4x0", *"abc", *phrase],
    )
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items))
    )
    overlaps_df = find_overlaps(
        create_documents_df(spark, list(map(" ".join, texts))), benchmark_df
    )
    assert_same_rows(
        overlaps_df.select("doc_id", "item_id", "n_matching"), [(0, 7, 12), (2, 4, 12)]
    )
    assert pair_counts[0] <= 3


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    item_words = generate_words(1, 40)
    leaked_words = [
        word.upper() if i % 6 else "other" for i, word in enumerate(item_words)
    ][4:]
    text = f"{generate_text(2, 50_000)}: {', '.join(leaked_words)}!"
    benchmark_df = create_df(
        spark,
        SCHEMAS["benchmark"],
        [
            (7, " ".join(item_words)),
            (7, " ".join(item_words)),
            (8, "too short to tell"),
        ],
    )
    overlaps_df = find_overlaps(
        create_documents_df(spark, [text, "too short to tell"]), benchmark_df
    )
    assert to_sorted_rows(overlaps_df) == [(0, 7, 50_000, 50_036, 4, 30)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    leaked_text = generate_text(1, 20)
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), None, 50, 50, 50]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, leaked_text, leaked_text, leaked_text, "clean"],
            doc_ids,
        )
    )
    benchmark_df = create_df(
        spark,
        SCHEMAS["benchmark"],
        [(None, leaked_text), (1, leaked_text), (2, None), (3, "")],
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert flagged_df.columns.count("n_matching") == 1 and flagged_df.count() == len(
        doc_ids
    )
    contaminated_df = flagged_df.where("contaminated").select(
        "doc_id", "n_overlaps", "n_matching"
    )
    assert_same_rows(contaminated_df, [(None, 2, 20), (50, 2, 20), (50, 2, 20)])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        docs_df.where(~docs_df.text.eqNullSafe(leaked_text)),
    )


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, corpus):
    items = [
        row["text"]
        for row in read_rows(corpus, "benchmark")
        if len((row["text"] or "").split()) >= 12
    ]
    rows = read_rows(corpus, "documents")
    verbatim_ids = {
        row["doc_id"]
        for row in rows
        if any(item in (row["text"] or "") for item in items)
    }
    flags = dict(
        queries.benchmark_contamination(spark, corpus)
        .select("doc_id", "contaminated")
        .collect()
    )
    flagged_ids = {doc_id for doc_id, flag in flags.items() if flag}
    assert (
        len(flags) == len(rows)
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 8
    )
