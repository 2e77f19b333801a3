import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries
from hazecast.llm.string_kernel import SubsequenceKernel
from hazecast.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_on_sample,
    fit_svm,
    fit_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    create_documents_df,
    read_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df

# Mild insults used to build synthetic toxic sentences.
INSULTS = ("blockhead", "numbskull", "wretched", "buffoon")


@pytest.fixture(scope="module")
def model():
    labels = np.arange(600) % 3 == 0
    insertions = [
        INSULTS[seed % 4] if is_toxic else "" for seed, is_toxic in enumerate(labels)
    ]
    sentences = [
        f"{generate_text(seed, 4)} {insertion} {generate_text(seed + 999, 3)}"
        for seed, insertion in enumerate(insertions)
    ]
    return fit_on_sample(pa.array(sentences), labels)


def test_subsequence_kernel_matches_brute_force():
    kernel = SubsequenceKernel(decay=0.5, powers=(1, 3))
    words = ["cat", "cart", "tatata", "a", "çà語"]

    def build_profile(word):
        padded_word, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded_word)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= 2:
                weights[tuple(padded_word[i] for i in indices)] += 0.5**gaps
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    cosines = np.array(
        [
            [
                sum(w * build_profile(b)[key] for key, w in build_profile(a).items())
                for b in words
            ]
            for a in words
        ]
    )
    actual = kernel.between(kernel.profiles(words), kernel.profiles(words[:3]))
    assert actual == pytest.approx((cosines + cosines**3)[:, :3] / 2, abs=1e-6)


def test_svm_finds_maximum_margin():
    weights, bias = fit_svm(
        np.array([[0.0], [1.0], [3.0], [9.0]]), np.array([-1, -1, 1, 1]), cost=1e6
    )
    assert (*weights, bias) == pytest.approx((1, -2), abs=1e-3)


def test_detects_obfuscated_insults(spark, model):
    spellings = [
        "BLOCKHEAD",
        "bloockhead",
        "numbxskull",
        "wrettched",
        "b.u.f.f.o.o.n",
        "b u f f o o n",
        "block*head",
    ]
    assert (
        min(
            evaluate_on_texts(
                spark, [f"Kalo {word} mine." for word in spellings], model.score("text")
            )
        )
        >= THRESHOLD
    )
    assert (
        max(
            evaluate_on_texts(
                spark,
                [*EDGE_CASE_TEXTS, "black bread", "a buffer"],
                model.score("text"),
            )
        )
        < THRESHOLD
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text(5000, 400_000)
    scores = evaluate_on_texts(
        spark,
        [clean_text, f"{clean_text}. You numbskull! Wretched buffoon."],
        model.score("text"),
    )
    assert scores[0] < THRESHOLD <= scores[1]


def test_drop_toxic_preserves_columns_and_clean_rows_including_nulls_and_duplicates(
    spark, model
):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [None, "kalo", "kalo", "buffoon", "buffoon"], [None, 1, 1, 2, 2]
        )
    )
    assert_same_rows(
        drop_toxic(docs_df, model), docs_df.where("doc_id IS DISTINCT FROM 2")
    )


@pytest.mark.parametrize(
    "rows", [[], [("buffoon", 1), ("kalo", None), (None, 0), ("?", 0)]]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    untrained_model = fit_toxicity(create_df(spark, "text string, toxic int", rows))
    assert evaluate_on_texts(
        spark, ["buffoon", None], untrained_model.score("text")
    ) == [0.0, 0.0]


def test_query_scores_every_document(spark, corpus):
    scored_rows = queries.toxicity_scores(spark, corpus).collect()
    assert len(scored_rows) == len(read_rows(corpus, "documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_query_predicts_held_out_toxicity_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    corrupted_labels = [
        dict(doc_id=doc_id, toxic=toxic ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, toxic in true_labels.items()
    ]
    corrupted_corpus = write_corpus(
        tmp_path, documents=read_rows(sample_dir, "documents"), labels=corrupted_labels
    )
    scored_rows = queries.toxicity_scores(spark, corrupted_corpus).collect()
    assert_same_rows(scored_rows, queries.toxicity_scores(spark, sample_dir))
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]
    )
