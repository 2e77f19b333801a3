"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum (Li, Owen and Zhang, 2012). An
empty bin copies the first non-empty bin in its own probe sequence (Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing", 2017). Only the low bits of each bin are stored, and similarity estimates are corrected
for the resulting random collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName, as_column
from hazecast.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix64,
    offsets_to_parent_indices,
)
from hazecast.llm.batches import map_texts
from hazecast.llm.words import NOT_BLANK, shingle_hashes, split_words

_EMPTY_BIN = np.uint64(2**64 - 1)
_PROBES_PER_BATCH = 2**16


@dataclass(frozen=True)
class MinHash:
    """MinHash fingerprints with `bins` values of `bits` bits each, over shingles of `shingle_words` words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % 8
            or self.shingle_words < 1
        ):
            raise ValueError(
                "A bin takes 1, 2, 4 or 8 bits, the bins must fill whole bytes, and shingles need words."
            )

    @property
    def size(self) -> int:
        """Fingerprint size in bytes."""
        return self.bins * self.bits // 8

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)

    def _densify(self, min_hashes: np.ndarray) -> None:
        """Fill empty bins in place, skipping all-empty rows. Probe sequences depend only on the bin, not the row."""
        is_filled, attempt = min_hashes != _EMPTY_BIN, 0
        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        bin_seeds = mix64(np.arange(1, self.bins + 1, dtype=np.uint64))[:, None]
        while len(rows):
            n_attempts = min(max(_PROBES_PER_BATCH // len(rows), 1), self.bins)
            probes = self._bin_of(
                mix64(
                    bin_seeds
                    + np.arange(attempt, attempt + n_attempts, dtype=np.uint64)
                    * GOLDEN_GAMMA
                )
            )
            hits = is_filled[rows[:, None], probes[bins]]
            has_hit = hits.any(axis=1)
            target_rows = rows[has_hit]
            target_bins = bins[has_hit]
            # Rehash each copied value with its bin's seed; otherwise one low-bit collision would count once per copy.
            min_hashes[target_rows, target_bins] = mix64(
                min_hashes[
                    target_rows, probes[target_bins, hits[has_hit].argmax(axis=1)]
                ]
                + bin_seeds[target_bins, 0]
            )
            rows = rows[~has_hit]
            bins = bins[~has_hit]
            attempt = attempt + n_attempts

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for a batch of texts."""
        hashes, offsets = shingle_hashes(
            split_words(pc.utf8_lower(texts), NOT_BLANK), self.shingle_words
        )
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.reshape(-1),
            offsets_to_parent_indices(offsets) * self.bins + self._bin_of(hashes),
            hashes,
        )
        self._densify(min_hashes)
        low_bits = (min_hashes.astype(np.uint8) & 2**self.bits - 1).reshape(
            -1, 8 // self.bits
        )
        packed = np.bitwise_or.reduce(
            low_bits << np.arange(0, 8, self.bits, dtype=np.uint8), axis=1
        )
        return to_binary_array(packed, np.arange(len(texts) + 1) * self.size)

    def compare(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Estimate the row-wise Jaccard similarity between two batches of fingerprints."""
        null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(
            zero_copy_only=False
        )
        flattened = [
            flatten_bytes(fingerprints.fill_null(bytes(self.size)))
            for fingerprints in (left, right)
        ]
        if any((np.diff(offsets) != self.size).any() for _, offsets in flattened):
            raise ValueError(f"Fingerprints of these settings have {self.size} bytes.")
        bit_fields = (
            np.arange(256)[:, None] >> np.arange(0, 8, self.bits) & 2**self.bits - 1
        )
        match_count_lookup = (bit_fields == 0).sum(axis=1).astype(np.uint8)
        match_rate = (
            match_count_lookup[flattened[0][0] ^ flattened[1][0]]
            .reshape(-1, self.size)
            .sum(axis=1)
            / self.bins
        )
        collision_prob = 0.5**self.bits
        return pa.array(
            np.clip((match_rate - collision_prob) / (1 - collision_prob), 0, 1),
            mask=null_mask,
        )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the binary fingerprint of a text, lowercased and tokenised on ASCII whitespace.

        Fingerprints are deterministic, and long texts are not truncated. A text shorter than `shingle_words` forms a
        single shingle. Null, empty and whitespace-only texts share one fingerprint, which is dissimilar to all others.
        """
        return map_texts(text, lambda: self.sketch, "binary")

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""

        def compare(left: pa.Array, right: pa.Array) -> pa.Array:
            return self.compare(left, right)

        return F.arrow_udf(compare, "double")(as_column(left), as_column(right))
