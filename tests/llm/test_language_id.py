import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries
from hazecast.llm.language_id import fit_language_id, fit_on_sample, forward_backward
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_words,
    read_rows,
    write_corpus,
)
from tests.support import create_df

# Two synthetic languages that share the word "ta".
SYLLABLES = {"north": "ta sk jör hv eld gn", "south": "ta zio lla que ñu ci"}


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model():
    languages = list(SYLLABLES) * 20
    return fit_on_sample(
        pa.array(
            [
                generate_language_text(language, seed, 60)
                for seed, language in enumerate(languages)
            ]
        ),
        pa.array(languages),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 3, 8, 12])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = [np.array(path) for path in product(range(3), repeat=end - start)]
        path_scores = [
            scores[range(start, end), path].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, bounds, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_locates_language_switch_and_labels_shared_word_by_context(spark, model):
    north = "Skjör hveld ta gnsk eldjör"
    south = "ziolla queñu ta cique llaci"
    [spans] = evaluate_on_texts(spark, [f"{north}, {south}."], model.spans("text"))
    switch_offset = len(north.encode())
    assert spans == [
        dict(start=0, end=switch_offset, lang="north"),
        dict(
            start=switch_offset + 2,
            end=switch_offset + 2 + len(south.encode()),
            lang="south",
        ),
    ]
    assert np.diag(model.transitions).min() > model.transitions[[0, 1], [1, 0]].max()


def test_long_text_is_assigned_majority_language(spark, model):
    [prediction] = evaluate_on_texts(
        spark,
        [
            f"{generate_language_text('north', 1, 100_000)} {generate_language_text('south', 2, 300_000)}"
        ],
        model.identify("text"),
    )
    assert prediction == dict(lang="south", score=pytest.approx(0.75, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301"]
    for text, prediction in zip(
        texts, evaluate_on_texts(spark, texts, model.identify("text"))
    ):
        assert (prediction == dict(lang="und", score=0)) == (
            not any(map(str.isalpha, text or ""))
        )
    assert evaluate_on_texts(spark, [None, "42"], model.spans("text")) == [[], []]


def test_predicts_undetermined_without_valid_training_data(spark):
    untrained_model = fit_language_id(
        create_df(
            spark,
            "text string, lang string",
            [("words", None), (None, "en"), ("1", "de")],
        )
    )
    assert evaluate_on_texts(spark, ["words"], untrained_model.identify("text")) == [
        dict(lang="und", score=0)
    ]


def test_query_labels_every_document(spark, corpus):
    predictions = queries.predicted_languages(spark, corpus).collect()
    assert len(predictions) == len(read_rows(corpus, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_query_predicts_held_out_languages_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "documents")
    corrupted_rows = [
        (
            row | {"lang": "wrong"}
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
            else row
        )
        for row in rows
    ]
    predictions = (
        queries.predicted_languages(
            spark, write_corpus(tmp_path, documents=corrupted_rows)
        )
        .where("held_out")
        .collect()
    )
    true_labels = {row["doc_id"]: row["lang"] for row in rows}
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.97
    )
