import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.llm.fingerprints import MinHash
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_on_texts, generate_text


def make_word_set_texts(num_texts: int, start: int, stop: int) -> pa.Array:
    return pa.array(
        [
            " ".join(f"{text_id}-{word_id}" for word_id in range(start, stop))
            for text_id in range(num_texts)
        ]
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("words", [3, 30, 900])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_sketches(bits, words):
    minhash = MinHash(bits=bits, shingle_words=1)
    left = make_word_set_texts(200, 0, words)
    right = make_word_set_texts(200, words // 3, words + words // 3)
    estimates = minhash.compare(minhash.sketch(left), minhash.sketch(right)).to_numpy()
    assert abs(estimates.mean() - 0.5) < 0.015 and estimates.std() < 0.08


def test_unrelated_single_shingle_texts_have_low_similarity():
    minhash = MinHash()
    estimates = minhash.compare(
        minhash.sketch(make_word_set_texts(300, 0, 1)),
        minhash.sketch(make_word_set_texts(300, 1, 2)),
    )
    assert np.max(estimates) < 0.1


def test_fingerprint_is_independent_of_other_rows(spark):
    minhash = MinHash()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 400_000)]
    fingerprints = evaluate_on_texts(spark, texts, minhash.fingerprint("text"))
    assert fingerprints == [
        minhash.sketch(pa.array([text or ""]))[0].as_py() for text in texts
    ]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {128}


def test_similarity_is_one_for_equal_texts_and_null_for_null_fingerprint(spark):
    minhash = MinHash()
    fingerprint_col = minhash.fingerprint("text")
    assert set(
        evaluate_on_texts(
            spark, EDGE_CASE_TEXTS, minhash.likeness(fingerprint_col, fingerprint_col)
        )
    ) == {1.0}
    assert set(
        evaluate_on_texts(
            spark,
            EDGE_CASE_TEXTS,
            minhash.likeness(fingerprint_col, F.lit(None).cast("binary")),
        )
    ) == {None}
    assert (
        evaluate_on_texts(spark, [], minhash.likeness(fingerprint_col, fingerprint_col))
        == []
    )
