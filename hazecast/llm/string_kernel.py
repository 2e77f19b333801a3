"""The gap-weighted subsequence kernel between words (Lodhi et al., "Text Classification using String Kernels", 2002).

Two words are similar if they share character subsequences, contiguous or not. This makes the kernel robust to spelling
variants with inserted, doubled or missing characters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np

from hazecast.llm.arrays import (
    GOLDEN_GAMMA,
    balanced_slices,
    concat_ranges,
    find_run_offsets,
)
from hazecast.llm.words import masked_hashes, to_code_points

# Each occurrence is packed into one sort key. From high bits to low: subsequence hash, word index, gap count.
_GAP_BITS, _WORD_BITS = 3, 13
MAX_PROFILE_WORDS = 2**_WORD_BITS
_CHARACTERS_PER_BATCH = 2**14


@dataclass(frozen=True)
class Profiles:
    """Sparse unit vectors of words, sorted by subsequence: word `owners[i]` has `weights[i]` for `subsequences[i]`."""

    words: int
    subsequences: np.ndarray
    owners: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over common subsequences of `length` characters, with up to `max_gaps` skips, each weighted by `decay`.

    Word boundaries count as characters. The kernel is the mean of the cosine similarity raised to each of `powers`:
    a low power generalizes across spelling variants, and a high power distinguishes a word from similar ones.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.9
    powers: tuple[int, ...] = (5, 16)

    def __post_init__(self):
        if (
            self.length < 1
            or not 0 <= self.max_gaps < 2**_GAP_BITS
            or not 0 < self.decay <= 1
            or min(self.powers) < 1
        ):
            raise ValueError(
                "The kernel takes a positive length and powers, up to 7 gaps and a decay of at most 1."
            )

    def profiles(self, words: Sequence[str]) -> Profiles:
        """Compute subsequence profiles for at most `MAX_PROFILE_WORDS` words."""
        code_points, word_indices, _ = to_code_points(words)
        word_tags = word_indices.astype(np.uint64) << _GAP_BITS
        sort_keys = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            max_offset = max(offsets, default=0)
            hashes = (
                masked_hashes(code_points, (0, *offsets)) * GOLDEN_GAMMA
                >> _GAP_BITS + _WORD_BITS
                << _GAP_BITS + _WORD_BITS
            )
            hashes |= word_tags[: len(hashes)] | np.uint64(max_offset + 1 - self.length)
            sort_keys.append(
                hashes[word_indices[: len(hashes)] == word_indices[max_offset:]]
            )
        occurrences = np.sort(np.concatenate(sort_keys).view(np.int64))
        run_starts = find_run_offsets(occurrences >> _GAP_BITS)[:-1]
        weights = np.add.reduceat(
            (self.decay ** np.arange(2**_GAP_BITS))[occurrences & 2**_GAP_BITS - 1],
            run_starts,
        )
        entries = occurrences[run_starts] >> _GAP_BITS
        word_indices = entries & MAX_PROFILE_WORDS - 1
        norms = np.sqrt(np.bincount(word_indices, weights * weights, len(words)))
        return Profiles(
            len(words),
            entries >> _WORD_BITS,
            word_indices,
            weights / norms[word_indices],
        )

    def profile_blocks(self, words: Sequence[str]) -> Iterator[Profiles]:
        """Yield profiles for any number of words in blocks of bounded size."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        return (
            self.profiles(words[block])
            for block in balanced_slices(sizes, _CHARACTERS_PER_BATCH)
        )

    def between(self, rows: Profiles, columns: Profiles) -> np.ndarray:
        """Compute the kernel matrix between two sets of profiles."""
        starts = np.searchsorted(rows.subsequences, columns.subsequences)
        counts = (
            np.searchsorted(rows.subsequences, columns.subsequences, "right") - starts
        )
        match_indices = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(columns.owners * rows.words, counts) + rows.owners[match_indices]
        )
        products = np.repeat(columns.weights, counts) * rows.weights[match_indices]
        cosines = np.bincount(
            flat_indices, products, rows.words * columns.words
        ).astype(np.float32)
        squares = [cosines]
        while 2 ** len(squares) <= max(self.powers):
            squares.append(squares[-1] * squares[-1])
        factor_lists = (
            [square for bit, square in enumerate(squares) if power >> bit & 1]
            for power in self.powers
        )
        values = reduce(
            np.add, (reduce(np.multiply, factors) for factors in factor_lists)
        ) / len(self.powers)
        return values.reshape(columns.words, rows.words).T
