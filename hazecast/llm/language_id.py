"""Language identification with a word-level linear-chain conditional random field (CRF; Lafferty et al., 2001).

Emission scores come from a word's affixes, character n-grams and entries in a learned lexicon, and learned transition
weights model language switches. Forward-backward computes each word's marginal language probabilities, so
mixed-language text can be labelled span by span. A text's overall language is the one with the largest share of words.

Training labels are per text. The CRF is trained on synthetic sequences built by concatenating runs of words from those
texts, which provides both language switches and word-level labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName
from hazecast.llm import arrays
from hazecast.llm.batches import TextFunction, map_texts
from hazecast.llm.sampling import SampleLimits, bounded_sample
from hazecast.llm.words import LETTER, WordCache, to_code_points, split_words

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
# Sizes include the word boundary marker. Shorter affixes are already covered by the n-grams.
_AFFIX_SIZES = (4, 5)
_NO_FEATURE = 0
_CHARACTERS_PER_BATCH = 2**15
_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class LanguageSettings:
    """Training and inference settings for the CRF.

    `sample` limits the labelled training data. A word joins a language's lexicon if it occurs at least `lexicon_count`
    times in that language's sample; other features are hashed into `2**feature_bits` weights. AdaGrad runs for `steps`
    steps on mini-batches of `step_words` words, sampled in runs averaging `run_words` words. At inference, texts are
    split into sequences of up to `chain_words` words.
    """

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=2**22)
    feature_bits: int = 17
    lexicon_count: int = 3
    steps: int = 150
    step_words: int = 2048
    run_words: int = 16
    chain_words: int = 128
    learning_rate: float = 0.1
    seed: int = 0


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts from the emission scores of word sequences.

    Sequences are processed in lockstep. They are sorted longest first, so those active at any position form a prefix.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_indices = [
        offsets[order[:num_active]] + position
        for position, num_active in enumerate(active_counts)
    ]
    potentials = np.exp(transitions - transitions.max()).astype(scores.dtype)
    emissions = []
    alphas = []
    for word_indices in step_indices:
        emission = np.ascontiguousarray(scores.take(word_indices, axis=0).T)
        emissions.append(np.exp(emission - emission.max(axis=0)))
        alpha = (
            emissions[-1] * (potentials.T @ alphas[-1][:, : len(word_indices)])
            if alphas
            else emissions[-1]
        )
        alphas.append(alpha / alpha.sum(axis=0))

    marginals = np.empty_like(scores)
    pair_sums = np.zeros_like(potentials)
    message = np.empty((len(potentials), 0), scores.dtype)
    for word_indices, emission, alpha in zip(
        reversed(step_indices), reversed(emissions), reversed(alphas)
    ):
        beta = np.ones_like(alpha)
        num_continuing = message.shape[1]
        beta[:, :num_continuing] = potentials @ message
        normalizers = (alpha * beta).sum(axis=0)
        pair_sums += (alpha / normalizers)[:, :num_continuing] @ message.T
        beta /= normalizers
        marginals[word_indices], message = (alpha * beta).T, emission * beta
    return marginals, pair_sums * potentials


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. The last axis of every array corresponds to the sorted `languages`.

    `lexicon` maps each word to its row in `listed_in`. Row 0 is reserved for out-of-vocabulary words.
    """

    settings: LanguageSettings
    languages: tuple[str, ...]
    lexicon: dict[str, int]
    listed_in: np.ndarray
    lexicon_weights: np.ndarray
    spelling_weights: np.ndarray
    transitions: np.ndarray

    def spelling_features(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed n-gram and affix feature ids (a row per size, a column per start position) and word offsets."""
        code_points, word_indices, offsets = to_code_points(words)
        positions = np.arange(len(code_points))
        is_first = positions == offsets[word_indices]
        remaining = offsets[word_indices + 1] - positions
        hashes = np.ones(len(code_points), np.uint64)
        features = []
        for size in (*_NGRAM_SIZES, *_AFFIX_SIZES):
            hashes = (hashes + np.roll(code_points, 1 - size)) * arrays.GOLDEN_GAMMA
            mask = (
                remaining >= size
                if size in _NGRAM_SIZES
                else (remaining == size) | (is_first & (remaining > size))
            )
            features.append(
                np.where(
                    mask,
                    (hashes >> 64 - self.settings.feature_bits).view(np.int64),
                    _NO_FEATURE,
                )
            )
        return np.stack(features), offsets

    def lexicon_features(self, words: Sequence[str]) -> np.ndarray:
        return self.listed_in[[self.lexicon.get(word, 0) for word in words]]

    def scores_of(
        self, spelling_ids: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
    ) -> np.ndarray:
        char_scores = sum(
            self.spelling_weights.take(feature_ids, axis=0)
            for feature_ids in spelling_ids
        )
        return (
            np.add.reduceat(char_scores, offsets[:-1])
            + in_lexicon @ self.lexicon_weights
        )

    def _word_scores(self, words: list[str]) -> pa.Array:
        padded_lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        batches = (
            words[chunk]
            for chunk in arrays.balanced_slices(padded_lengths, _CHARACTERS_PER_BATCH)
        )
        scores = [
            self.scores_of(*self.spelling_features(batch), self.lexicon_features(batch))
            for batch in batches
        ]
        flat_scores = np.concatenate([np.empty(0, np.float32), *scores], axis=None)
        return pa.FixedSizeListArray.from_arrays(flat_scores, len(self.languages))

    def _label_words(
        self, cache: WordCache, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield word slices and their language marginals in bounded chunks, never splitting a sequence."""
        positions = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
        seq_offsets = np.append(
            np.flatnonzero(positions % self.settings.chain_words == 0), len(words)
        )
        for chunk in arrays.balanced_slices(
            np.diff(seq_offsets) * len(self.languages), _CELLS_PER_BATCH
        ):
            word_slice = slice(seq_offsets[chunk.start], seq_offsets[chunk.stop])
            scores = (
                cache(words[word_slice])
                .flatten()
                .to_numpy()
                .reshape(-1, len(self.languages))
            )
            yield word_slice, forward_backward(
                scores,
                seq_offsets[chunk.start : chunk.stop + 1] - word_slice.start,
                self.transitions,
            )[0]

    def identifier(self) -> TextFunction:
        """Return a function that predicts the language and score of each text in a batch."""
        cache = WordCache(self._word_scores)
        lang_codes = pa.array([*self.languages, UNDETERMINED])

        def identify(texts: pa.Array) -> pa.Array:
            words = split_words(pc.utf8_lower(texts), LETTER)
            text_indices = arrays.offsets_to_parent_indices(words.bounds)
            prob_sums = np.zeros((len(texts), len(self.languages)))
            for word_slice, marginals in self._label_words(
                cache, words.strings(), words.bounds
            ):
                starts = arrays.find_run_offsets(text_indices[word_slice])[:-1]
                prob_sums[text_indices[word_slice][starts]] += np.add.reduceat(
                    marginals, starts, dtype=np.float64
                )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions = lang_codes.take(
                np.where(has_letter, prob_sums.argmax(axis=1), len(self.languages))
            )
            scores = (
                prob_sums.max(axis=1) / np.maximum(np.diff(words.bounds), 1)
            ).round(5)
            is_determined = pc.not_equal(predictions, UNDETERMINED).to_numpy(
                zero_copy_only=False
            )
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores * is_determined)], ["lang", "score"]
            )

        return identify

    def segmenter(self) -> TextFunction:
        """Return a function that segments each text in a batch into single-language spans."""
        cache = WordCache(self._word_scores)
        lang_codes = pa.array(self.languages)

        def segment(texts: pa.Array) -> pa.Array:
            words = split_words(texts, LETTER)
            chunks = self._label_words(
                cache, pc.utf8_lower(words.strings()), words.bounds
            )
            labels = np.concatenate(
                [
                    np.empty(0, np.int64),
                    *(marginals.argmax(axis=1) for _, marginals in chunks),
                ]
            )
            text_indices = arrays.offsets_to_parent_indices(words.bounds)
            runs = arrays.find_run_offsets(labels, text_indices)
            text_starts = (
                arrays.flatten_bytes(texts)[1] + np.arange(1, len(texts) + 2)
            )[text_indices[runs[:-1]]]
            bounds = [
                pa.array(words.starts[runs[:-1]] - text_starts),
                pa.array(words.ends[runs[1:] - 1] - text_starts),
            ]
            spans = pa.StructArray.from_arrays(
                [*bounds, lang_codes.take(labels[runs[:-1]])], ["start", "end", "lang"]
            )
            return arrays.to_list_array(spans, np.searchsorted(runs, words.bounds))

        return segment

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted `lang` and its `score`, the expected fraction of words in that language.

        Null texts and texts without letters return `und` with score 0. Texts are never truncated. Ties are broken
        alphabetically by language. The result depends only on the text.
        """
        return map_texts(text, self.identifier, "lang string, score double")

    def spans(self, text: ColumnOrName) -> Column:
        """Return spans of a single `lang`, with `start` and `end` as UTF-8 byte offsets.

        Texts without words return an empty array.
        """
        return map_texts(
            text, self.segmenter, "array<struct<start: long, end: long, lang: string>>"
        )


def _init_model(
    languages: Sequence[str],
    counts: np.ndarray,
    vocabulary: np.ndarray,
    settings: LanguageSettings,
) -> LanguageModel:
    """Create a CRF with zero weights and a lexicon built from the per-language word `counts`."""
    in_lexicon = counts >= settings.lexicon_count
    num_langs = len(languages)
    lexicon_indices = np.flatnonzero(in_lexicon.any(axis=1))
    return LanguageModel(
        settings,
        tuple(languages),
        lexicon={word: row for row, word in enumerate(vocabulary[lexicon_indices], 1)},
        listed_in=np.vstack([np.zeros(num_langs, bool), in_lexicon[lexicon_indices]]),
        lexicon_weights=np.zeros((num_langs, num_langs), np.float32),
        spelling_weights=np.zeros((2**settings.feature_bits, num_langs), np.float32),
        transitions=np.zeros((num_langs, num_langs), np.float32),
    )


def _sample_word_runs(
    offsets: np.ndarray, settings: LanguageSettings, rng: np.random.Generator
):
    """Sample runs of consecutive words and return their indices and labels. `offsets` delimits each language."""
    run_ids = np.cumsum(rng.random(settings.step_words) < 1 / settings.run_words)
    labels = rng.integers(len(offsets) - 1, size=run_ids[-1] + 1)[run_ids]
    positions = rng.integers(offsets[-1] * len(offsets), size=run_ids[-1] + 1)[
        run_ids
    ] + np.arange(len(run_ids))
    return offsets[labels] + positions % np.diff(offsets)[labels], labels


def _compute_gradients(
    model: LanguageModel, words: Sequence[str], labels: np.ndarray
) -> list[tuple]:
    """Return log-likelihood gradients as (rows, values) pairs for the spelling, lexicon and transition weights."""
    num_langs = len(model.languages)
    seq_length = 2 * model.settings.run_words
    (spelling_ids, offsets), in_lexicon = model.spelling_features(
        words
    ), model.lexicon_features(words)
    seq_offsets = np.append(np.arange(0, len(words), seq_length), len(words))
    marginals, expected = forward_backward(
        model.scores_of(spelling_ids, offsets, in_lexicon),
        seq_offsets,
        model.transitions,
    )
    errors = np.eye(num_langs)[labels] - marginals

    non_initial = np.flatnonzero(np.arange(len(words)) % seq_length)
    observed = np.bincount(
        labels[non_initial - 1] * num_langs + labels[non_initial],
        minlength=num_langs * num_langs,
    ).reshape(num_langs, num_langs)
    size_indices, char_indices = np.nonzero(spelling_ids != _NO_FEATURE)
    encoded = pa.array(spelling_ids[size_indices, char_indices]).dictionary_encode()
    word_indices = arrays.offsets_to_parent_indices(offsets)[char_indices]
    spelling_grad = np.column_stack(
        [np.bincount(encoded.indices.to_numpy(), col[word_indices]) for col in errors.T]
    )
    return [
        (encoded.dictionary.to_numpy(), spelling_grad),
        (..., in_lexicon.T @ errors),
        (..., observed - expected),
    ]


def fit_on_sample(
    texts: pa.Array, langs: pa.Array, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit the CRF on in-memory texts. If they contain no words, the model always predicts `und`."""
    order = pc.sort_indices(langs)
    words = split_words(pc.utf8_lower(texts.take(order)), LETTER)
    encoded_langs = (
        langs.take(order)
        .take(arrays.offsets_to_parent_indices(words.bounds))
        .dictionary_encode()
    )
    languages = encoded_langs.dictionary.to_pylist() or [UNDETERMINED]
    labels = encoded_langs.indices.to_numpy()
    encoded_words = words.strings().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    counts = np.zeros((len(vocabulary), len(languages)), np.int32)
    np.add.at(counts, (word_ids, labels), 1)
    model = _init_model(languages, counts, vocabulary, settings)

    params = [model.spelling_weights, model.lexicon_weights, model.transitions]
    accumulators = [np.ones_like(param) for param in params]
    rng = np.random.default_rng(settings.seed)
    lang_offsets = arrays.find_run_offsets(labels)
    for _ in range(settings.steps if len(languages) > 1 else 0):
        indices, batch_labels = _sample_word_runs(lang_offsets, settings, rng)
        for param, acc, (rows, grad) in zip(
            params,
            accumulators,
            _compute_gradients(model, vocabulary[word_ids[indices]], batch_labels),
        ):
            acc[rows] += grad**2
            param[rows] += settings.learning_rate * grad / np.sqrt(acc[rows])
    return model


def fit_language_id(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit the CRF on a sample of a DataFrame with `text` and `lang` columns, limited by `settings.sample`.

    Rows with a null language or no words are dropped, and duplicate rows count once. Other columns are ignored.
    If no rows remain, as with empty input, the model always predicts `und`.
    """
    sample = bounded_sample(
        labelled.select("text", F.col("lang").cast("string").alias("label")),
        settings.sample,
    )
    return fit_on_sample(sample["text"], sample["label"], settings)
