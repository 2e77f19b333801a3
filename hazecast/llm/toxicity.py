"""Toxicity classification using a sentence-level support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of `SubsequenceKernel` over all word pairs. The Nystroem method approximates it
with a few landmark words (Williams and Seeger, 2001), so a sentence's margin is a sum over its words, and each task
evaluates the kernel once per distinct word. A text's score combines its most toxic sentences and its toxic fraction.

Labels may apply to single sentences or to longer texts, from which sentence labels are inferred: all sentences in a
clean text are clean, and a sentence in a toxic text is toxic if it has a word strongly associated with toxic texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName
from hazecast.llm import arrays
from hazecast.llm.batches import TextFunction, map_texts
from hazecast.llm.sampling import SampleLimits, bounded_sample
from hazecast.llm.string_kernel import MAX_PROFILE_WORDS, Profiles, SubsequenceKernel
from hazecast.llm.words import LETTER_OR_DIGIT, WordCache, Words, split_words

THRESHOLD = 0.3

_MAX_SENTENCE_WORDS = 32
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?\n"))
_NEWTON_STEPS = 30
_BATCH_ROWS = 2048
_MARGIN_SLOPE = 4
_CALIBRATION_RIDGE = 0.3
# (quantile, fraction) pairs: a candidate word must reach this fraction of this quantile of toxic texts' top word scores.
_CANDIDATE_THRESHOLDS = ((0.5, 0.45), (0.02, 0.75))
_STEM_SIZES = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    `sample` limits the labelled training texts, and `landmarks` limits the initial candidate toxic words. Each of the
    `turns` rounds of hard negative mining adds the top `hard_sentences` clean sentences by score to the training set,
    and the top `lookalikes` clean words to the landmarks. `cost` is the SVM's C, weighing margin errors against the norm.
    """

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=2**23)
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 256
    lookalikes: int = 24
    hard_sentences: int = 2000
    turns: int = 3
    cost: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.landmarks, self.turns) < 1
            or self.landmarks + self.turns * self.lookalikes > MAX_PROFILE_WORDS
        ):
            raise ValueError(
                f"A fit takes at least one turn, and from 1 to {MAX_PROFILE_WORDS} landmarks in all."
            )


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences. `words[i]` belongs to sentence `owners[i]`; `bounds` holds each text's sentence offsets."""

    words: pa.Array
    owners: np.ndarray
    bounds: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, word_values, self.bounds[-1])

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum sentence value for each text, or 0 for a text with no sentences."""
        max_values = np.zeros(len(self.bounds) - 1)
        has_sentences = np.diff(self.bounds) > 0
        max_values[has_sentences] = np.maximum.reduceat(
            values, self.bounds[:-1][has_sentences]
        )
        return max_values


def _merge_word_fragments(
    words: Words, strings: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Merge possibly obfuscated words like `fo*ol` or `f o o l`. Return them with their first fragments' indices."""
    is_single_char = pc.utf8_length(strings).to_numpy() == 1
    gaps = words.starts[1:] - words.ends[:-1]
    ends = words.ends[:-1]
    is_non_space_gap = (words.data[ends] > ord(" ")) & (
        words.data[ends + gaps - 1] > ord(" ")
    )
    should_merge = ((gaps <= 2) & is_non_space_gap) | (
        (gaps == 1)
        & (words.data[ends] == ord(" "))
        & is_single_char[1:]
        & is_single_char[:-1]
    )
    first_indices, last_indices = (
        np.flatnonzero(np.diff(should_merge, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    fragments = strings.take(
        arrays.concat_ranges(first_indices, last_indices - first_indices + 1)
    )
    return (
        pc.binary_join(
            arrays.to_list_array(
                fragments, arrays.lengths_to_offsets(last_indices - first_indices + 1)
            ),
            "",
        ),
        first_indices,
    )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at `.`, `!`, `?` and newlines, and at least every 32 words. Merged fragments are added as words."""
    words = split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    strings = words.strings()
    positions = np.arange(len(words.starts))
    is_sentence_start = np.zeros(len(positions) + 1, bool)
    is_sentence_start[
        np.searchsorted(
            words.starts, np.flatnonzero(_IS_SENTENCE_TERMINATOR.take(words.data))
        )
    ] = True
    is_sentence_start = (
        positions - np.maximum.accumulate(positions * is_sentence_start[:-1])
    ) % _MAX_SENTENCE_WORDS == 0
    cumulative_starts = arrays.lengths_to_offsets(is_sentence_start)
    sentence_ids, (merged_words, first_indices) = cumulative_starts[
        1:
    ] - 1, _merge_word_fragments(words, strings)
    return Sentences(
        pa.concat_arrays([strings, merged_words]),
        np.append(sentence_ids, sentence_ids[first_indices]),
        cumulative_starts[words.bounds],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is `bias` plus each word's kernel values with `landmarks`, times `weights`.

    `calibration` holds the coefficients that map a text's aggregated margins to the log-odds that it is toxic.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    weights: np.ndarray
    bias: float = -1.0
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0, -np.inf)

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        landmark_profiles = self.kernel.profiles(self.landmarks)
        block_margins = (
            self.kernel.between(block, landmark_profiles) @ self.weights
            for block in self.kernel.profile_blocks(words)
        )
        # Round off floating-point noise, which depends on a word's position in its block.
        return np.concatenate([np.empty(0), *block_margins]).round(9)

    def scorer(self) -> TextFunction:
        """Return a function that scores a batch of texts."""
        margin_cache = WordCache(lambda words: pa.array(self.word_margins(words)))

        def score(texts: pa.Array) -> pa.Array:
            sentences = split_sentences(texts)
            features = _text_features(
                sentences,
                sentences.totals(margin_cache(sentences.words).to_numpy()) + self.bias,
            )
            return pa.array(_logistic((features * self.calibration).sum(axis=1)))

        return score

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic, from 0 to 1.

        All sentences are scored, regardless of text length. A null or empty text scores like one with only non-toxic
        words. The score depends only on the text, so identical texts get the same score.
        """
        return map_texts(text, self.scorer, "double")


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing L2-regularized squared hinge loss, using Newton steps on support vectors."""
    ridge = np.append(np.ones(features.shape[1]), 1e-6) / (2 * cost)

    def compute_hinge_losses(params: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ params[:-1] + params[-1]), 0)

    def compute_loss(params: np.ndarray) -> float:
        return ridge @ params**2 + (compute_hinge_losses(params) ** 2).sum()

    params = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        support_indices = np.flatnonzero(compute_hinge_losses(params))
        hessian = np.diag(ridge)
        rhs = np.zeros(len(ridge))
        for batch_indices in np.array_split(
            support_indices, len(support_indices) // _BATCH_ROWS + 1
        ):
            batch = np.column_stack(
                [features[batch_indices], np.ones(len(batch_indices))]
            )
            hessian += batch.T @ batch
            rhs += labels[batch_indices] @ batch
        # Avoid `np.linalg.solve`: OpenBLAS's parallel LU can hang after a fork, and starting Spark forks the process.
        step = np.linalg.lstsq(hessian, rhs)[0] - params
        if np.abs(step).max() < 1e-9:
            break
        params = min(
            (params + step / 2**halvings for halvings in range(6)), key=compute_loss
        )
    return params[:-1], float(params[-1])


def _text_features(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Build per-text features: maximum sentence toxicity, other sentences' toxicity, toxic fraction, and intercept."""
    scores = _logistic(_MARGIN_SLOPE * margins)
    counts = np.diff(sentences.bounds)
    max_scores = sentences.worst(scores)
    sum_squares = np.bincount(
        arrays.offsets_to_parent_indices(sentences.bounds), scores**2, len(counts)
    )
    remaining_toxicity = np.minimum(sum_squares - max_scores**2, 1)
    return np.column_stack(
        [
            max_scores,
            remaining_toxicity,
            np.tanh(10 * sum_squares / np.maximum(counts, 1)),
            np.ones(len(counts)),
        ]
    )


def _fit_logistic(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with label smoothing (Platt scaling). The last feature is the intercept."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    params, ridge = np.zeros(features.shape[1]), np.append(
        np.full(features.shape[1] - 1, _CALIBRATION_RIDGE), 1e-9
    )

    def compute_loss(params: np.ndarray) -> float:
        log_odds = features @ params
        return (
            ridge @ params**2 / 2
            + (np.logaddexp(0, log_odds) - targets * log_odds).sum()
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(features @ params)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.diag(ridge)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - ridge * params
        )
        params = min(
            (params + step / 2**halvings for halvings in range(12)), key=compute_loss
        )
    return tuple(params.tolist())


class _ToxicityTrainer:
    """Trains a `ToxicityModel` on the sentences of a labelled sample."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, settings: ToxicitySettings):
        self.sentences = split_sentences(texts)
        self.toxic = toxic
        self.settings = settings
        encoded = self.sentences.words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.texts = arrays.offsets_to_parent_indices(self.sentences.bounds)
        self.random = np.random.default_rng(settings.seed)

    def _uses(self) -> np.ndarray:
        """Return each vocabulary word's document frequency in toxic texts and in clean texts.

        Occurrences with the same preceding word count once, so near-duplicate texts don't inflate rare words' scores.
        """
        vocab_size = len(self.vocabulary)
        text_ids = self.texts[self.sentences.owners]
        _, first_indices = np.unique(
            text_ids * vocab_size + self.codes, return_index=True
        )
        context_keys = (
            self.codes[first_indices - 1].astype(np.int64) * 2
            + ~self.toxic[text_ids[first_indices]]
        ) * vocab_size + self.codes[first_indices]
        return np.bincount(
            pc.unique(pa.array(context_keys)).to_numpy() % (2 * vocab_size),
            minlength=2 * vocab_size,
        ).reshape(2, -1)

    def suspicion(self) -> np.ndarray:
        """Score each word's association with toxic texts as its log-odds plus that of its highest-scoring stem."""
        doc_freqs = self._uses()
        words = pa.array(self.vocabulary, pa.string())
        class_priors = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (
            doc_freqs.sum() + 2
        )

        def compute_log_odds(terms: pa.Array) -> np.ndarray:
            codes = terms.dictionary_encode().indices.to_numpy()
            totals = np.stack(
                [np.bincount(codes, class_freqs) for class_freqs in doc_freqs]
            )
            return np.subtract(*np.log(totals / class_priors + 1 / class_priors.min()))[
                codes
            ]

        stem_log_odds = [
            compute_log_odds(pc.utf8_slice_codeunits(words, 0, size))
            for size in _STEM_SIZES
        ]
        return compute_log_odds(words) + np.max(
            [compute_log_odds(words), *stem_log_odds], axis=0
        )

    def _misspelled(self, word: str) -> str:
        """Return `word` with a copy of one of its characters inserted at a random position after the first."""
        insert_after, source_index = self.random.integers(len(word), size=2)
        return word[: insert_after + 1] + word[source_index] + word[insert_after + 1 :]

    def _kernel_rows(
        self,
        sentence_mask: np.ndarray,
        landmarks: Profiles,
        misspell_codes: Sequence[int] = (),
    ) -> np.ndarray:
        """Compute the kernel matrix between selected sentences and landmarks, misspelling words in `misspell_codes`."""
        kernel = self.settings.kernel
        word_mask = sentence_mask[self.sentences.owners]
        row_indices = (np.cumsum(sentence_mask) - 1)[self.sentences.owners[word_mask]]
        order = np.argsort(row_indices, kind="stable")
        row_indices = row_indices[order]
        codes = self.codes[word_mask][order]
        words = self.vocabulary[codes]
        misspell_mask = np.isin(codes, misspell_codes)
        words[misspell_mask] = [self._misspelled(word) for word in words[misspell_mask]]
        kernel_matrix = np.zeros((sentence_mask.sum(), landmarks.words))
        offset = 0
        for block in kernel.profile_blocks(words):
            starts = arrays.find_run_offsets(
                row_indices[offset : offset + block.words]
            )[:-1]
            kernel_matrix[row_indices[offset + starts]] += np.add.reduceat(
                kernel.between(block, landmarks), starts
            )
            offset += block.words
        return kernel_matrix

    def _fit_machine(
        self,
        landmarks: np.ndarray,
        candidates: np.ndarray,
        positive_mask: np.ndarray,
        negative_mask: np.ndarray,
    ) -> ToxicityModel:
        """Train the SVM on the Nystroem features of the selected sentences."""
        kernel = self.settings.kernel
        words = tuple(self.vocabulary[landmarks])
        profiles = kernel.profiles(words)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.between(profiles, profiles).astype(float)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
            eigenvalues[eigenvalues > 1e-5]
        )
        # Augment the toxic sentences with misspelled copies to make the model robust to inserted characters.
        subsets = (positive_mask, ()), (positive_mask, candidates), (negative_mask, ())
        features = np.concatenate(
            [
                self._kernel_rows(mask, profiles, misspell_codes) @ whitening
                for mask, misspell_codes in subsets
            ]
        )
        weights, bias = fit_svm(
            features,
            np.repeat([1, -1], [2 * positive_mask.sum(), negative_mask.sum()]),
            self.settings.cost,
        )
        return ToxicityModel(kernel, words, whitening @ weights, bias)

    def fit(self) -> ToxicityModel:
        settings = self.settings
        sentences = self.sentences
        in_toxic_text = self.toxic[self.texts]
        word_scores = self.suspicion()
        margins = np.full(len(in_toxic_text), -np.inf)
        np.maximum.at(margins, sentences.owners, word_scores[self.codes])
        max_scores = sentences.worst(margins)[np.unique(self.texts[in_toxic_text])]
        threshold = min(
            np.median(max_scores),
            max(
                fraction * np.quantile(max_scores, quantile)
                for quantile, fraction in _CANDIDATE_THRESHOLDS
            ),
        )
        candidates = np.argsort(-word_scores, kind="stable")[
            : min(settings.landmarks, (word_scores >= threshold).sum())
        ]
        landmarks = candidates
        positive_mask = in_toxic_text & (margins >= threshold)
        negative_mask = np.zeros(len(margins), bool)
        clean_words = np.unique(self.codes[~in_toxic_text[sentences.owners]])
        for _ in range(settings.turns):
            unused_negatives = np.flatnonzero(~in_toxic_text & ~negative_mask)
            negative_mask[
                unused_negatives[
                    np.argsort(-margins[unused_negatives], kind="stable")[
                        : settings.hard_sentences
                    ]
                ]
            ] = True
            model = self._fit_machine(
                landmarks, candidates, positive_mask, negative_mask
            )
            word_margins = model.word_margins(self.vocabulary)
            margins = sentences.totals(word_margins[self.codes]) + model.bias
            hard_negative_words = clean_words[
                np.argsort(-word_margins[clean_words], kind="stable")[
                    : settings.lookalikes
                ]
            ]
            landmarks = np.union1d(landmarks, hard_negative_words)
        return replace(
            model,
            calibration=_fit_logistic(_text_features(sentences, margins), self.toxic),
        )


def fit_on_sample(
    texts: pa.Array, toxic: np.ndarray, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on in-memory texts. If either class has no words, the model scores every text 0."""
    trainer = _ToxicityTrainer(texts, toxic, settings)
    if len(set(toxic[trainer.texts].tolist())) < 2:
        return ToxicityModel(settings.kernel, (), np.empty(0))
    return trainer.fit()


def fit_toxicity(
    labelled_docs: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on a DataFrame of `text` and `toxic` (0 or 1), sampled within the `settings.sample` limits.

    Rows with a null label or no text are dropped, and duplicates count once. Other columns are ignored. If either
    class is missing, as in an empty DataFrame, the model scores every text 0.
    """
    sample = bounded_sample(
        labelled_docs.select("text", F.col("toxic").cast("boolean").alias("label")),
        settings.sample,
    )
    return fit_on_sample(
        sample["text"], sample["label"].to_numpy(zero_copy_only=False), settings
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = ToxicitySettings.sample.rows,
) -> DataFrame:
    """Return `text` and `toxic` for up to `max_per_class` labelled ids per class, sampled by a hash of the id.

    The sampled labels are small enough to broadcast, so the join does not shuffle the texts.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    toxic_labels, clean_labels = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_labels.union(clean_labels)), "doc_id")
        .select("text", "toxic")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows whose `text` scores at or above `threshold`, leaving the other rows unchanged."""
    return docs.where(model.score("text") < threshold)
