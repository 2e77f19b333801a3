"""Vectorized word tokenization and shingling of text batches, without a Python object per word."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import regex
import xxhash

from hazecast.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)

# Regex character classes that define a word. None may match the line feed, which separates texts.
NOT_BLANK = r"[^\x20\x09-\x0D]"
LETTER = r"[\p{L}\p{M}]"
LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"

_LINE_FEED = 0x0A
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word `i` is `data[starts[i]:ends[i]]`; `bounds` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = to_binary_array(self.data, offsets).view(pa.string())
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sizes = self.ends - self.starts
        blocks = sliding_uint64_view(self.data)
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        multiblock_idx = np.flatnonzero(sizes > 8)
        tails = (
            blocks[self.starts[multiblock_idx] + 8]
            & _LOW_BYTE_MASKS[np.minimum(sizes[multiblock_idx] - 8, 8)]
        )
        hashes[multiblock_idx] = mix64(hashes[multiblock_idx] ^ tails)
        long_word_idx = multiblock_idx[sizes[multiblock_idx] > _SHORT_WORD_BYTES]
        data = memoryview(self.data)
        spans = zip(
            self.starts[long_word_idx].tolist(), self.ends[long_word_idx].tolist()
        )
        hashes[long_word_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes


def _bytes_in_class(data: np.ndarray, char_class: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose character is in `char_class`, matching only distinct characters."""
    matches = regex.compile(char_class).fullmatch
    lookup_table = bytes(
        byte >= 0x80 or matches(chr(byte)) is not None for byte in range(256)
    )
    in_class = np.frombuffer(bytearray(data).translate(lookup_table), bool)

    lead_idx = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_idx] >= 0xE0).astype(np.int64) + (data[lead_idx] >= 0xF0)
    encoded = sliding_uint64_view(data)[lead_idx] & _LOW_BYTE_MASKS[sizes]
    decoded = {
        code: code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in np.unique(encoded).tolist()
    }
    unmatched = np.isin(
        encoded,
        np.array(
            [code for code, char in decoded.items() if not matches(char)], np.uint64
        ),
    )
    in_class[concat_ranges(lead_idx[unmatched], sizes[unmatched])] = False
    return in_class


def split_words(texts: pa.Array, char_class: str) -> Words:
    """Tokenize texts into maximal runs of `char_class`. A line feed precedes each text in `Words.data`."""
    data, text_offsets = flatten_bytes(texts)
    data = np.insert(
        data, np.append(text_offsets, [len(data)] * _SHORT_WORD_BYTES), _LINE_FEED
    )
    in_class = _bytes_in_class(data, char_class)
    boundaries = np.flatnonzero(in_class[1:] != in_class[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
    )


def masked_hashes(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the 64-bit values at `offsets` within each full sliding window. `offsets` must be ascending."""
    num_windows = max(len(values) - offsets[-1], 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return hashes


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's `size`-word shingles, keeping duplicates. A shorter non-empty text yields one shingle."""
    lengths = np.diff(words.bounds)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size - 1), 0)
    starts = words.bounds[:-1] + (size - 1) * np.arange(len(lengths))
    shingle_counts = np.maximum(lengths - size + 1, lengths > 0)
    return mix64(
        masked_hashes(padded, range(size))[concat_ranges(starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def to_code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Wrap each word in boundary markers and return the code points, their word indices and the word offsets."""
    marked = "".join(f"<{word}>" for word in words)
    offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    return (
        np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.uint64),
        offsets_to_parent_indices(offsets),
        offsets,
    )


class WordCache:
    """Memoizes a computed value per distinct word. The cache is cleared when it exceeds `capacity` bytes."""

    _ENTRY_BYTES = 128

    def __init__(self, compute: Callable[[list[str]], pa.Array], capacity: int = 2**26):
        self._compute, self._capacity = compute, capacity
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._values, self._key_bytes = self._compute([]), 0

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._key_bytes + self._values.nbytes > self._capacity:
            self._forget()
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._places.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        misses = distinct[indices < 0].tolist()
        indices[indices < 0] = len(self._values) + np.arange(len(misses))
        self._places.update(zip(misses, count(len(self._values))))
        self._key_bytes += sum(map(len, misses)) + self._ENTRY_BYTES * len(misses)
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        return self._values.take(indices[encoded.indices.to_numpy()])
