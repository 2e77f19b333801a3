import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.batches import slice_by_text_bytes, rebatch_by_group
from hazecast.llm.sampling import SampleLimits, bounded_sample
from hazecast.llm.words import (
    LETTER,
    LETTER_OR_DIGIT,
    NOT_BLANK,
    WordCache,
    split_words,
)
from tests.llm.support import generate_text
from tests.support import create_df


@settings(deadline=None)
@given(
    st.lists(st.text(max_size=60), max_size=5),
    st.sampled_from([NOT_BLANK, LETTER, LETTER_OR_DIGIT]),
)
def test_split_words_matches_regex_and_hashes_consistently(texts, char_class):
    words = split_words(
        pa.array(["skipped", *texts, *texts], pa.string())[1:], char_class
    )
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    words_by_text = [
        strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_by_text == [
        regex.findall(f"{char_class}+", text) for text in 2 * texts
    ]
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_slices_batches_by_bytes_and_isolates_oversized_text():
    texts = pa.array(["x" * size for size in (3000, 3000, 3000, 50_000, 0, 0, 8000)])
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in slice_by_text_bytes(texts, 9000)
    ] == [(0, 2), (2, 3), (3, 4), (4, 7)]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3, 4], [4])
    ]
    groups = [
        group.tolist()
        for batch, bounds in rebatch_by_group(batches, ["key"])
        for group in np.split(batch["key"], bounds[1:-1])
    ]
    assert groups == [[1], [2, 2, 2, 2], [3], [4, 4]]


@pytest.mark.parametrize(
    ("capacity", "computed"),
    [(10_000, ["a", "bb", "ccc"]), (1, ["a", "bb", "ccc", "a"])],
)
def test_word_cache_computes_each_word_once_until_full(capacity, computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array(map(len, words), pa.int64()),
        capacity,
    )
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    assert cache_misses == computed


def test_sample_respects_limits_favours_rare_labels_and_ignores_partitioning(spark):
    rows = [
        (generate_text(seed, 20), "rare" if seed < 5 else "usual")
        for seed in range(2000)
    ]
    labelled_df = create_df(
        spark,
        "text string, label string",
        [*rows, *rows[:50], (None, "rare"), ("text", None)],
    )
    for limits in (
        SampleLimits(rows=100, text_bytes=10**6),
        SampleLimits(rows=10**4, text_bytes=10_000),
    ):
        sample = bounded_sample(labelled_df, limits)
        texts = sample["text"].to_pylist()
        assert (
            20 < len(texts) == len(set(texts)) <= limits.rows
            and sum(map(len, texts)) <= limits.text_bytes
        )
        assert sample["label"].to_pylist().count("rare") == 5
    assert bounded_sample(labelled_df.repartition(3), limits) == sample
    with pytest.raises(ValueError, match="labels"):
        bounded_sample(labelled_df, SampleLimits(10, 10_000, labels=1))


@pytest.mark.parametrize(
    "call",
    [
        "plan_bins(np.arange(1, 257), np.arange(256, 0, -1), 256)",
        "fit_svm(np.eye(2, 150), np.array([1, -1]), 1)",
    ],
)
def test_planning_and_fitting_do_not_hang_after_spark_style_fork(call):
    script = f"""
import subprocess
import numpy as np
from hazecast.llm.cutting_stock import plan_bins
from hazecast.llm.toxicity import fit_svm
subprocess.run(["true"], preexec_fn=int)
{call}"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=120,
    )
