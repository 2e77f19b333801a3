"""Two-stage suffix sorting (Itoh and Tanaka 1999; Ko and Aluru 2003), to a fixed depth, for one block of bytes.

Only S-type suffixes (those smaller than their successors) are sorted by comparison. The order of the remaining L-type
suffixes is induced from their successors in a single scan over the first-byte buckets.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazecast.llm.arrays import find_run_offsets

_COMPARE_BATCH_SIZE = 2048


def is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those whose first byte is smaller than the next byte that differs from it."""
    run_offsets = find_run_offsets(data)
    values = data[run_offsets[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(run_offsets))


def _bucket_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group suffixes into buckets by first byte, preserving their relative order."""
    suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
    offsets = find_run_offsets(data[suffixes]).tolist()
    return (
        (int(data[suffixes[start]]), suffixes[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def _needed_suffixes(is_s_type: np.ndarray, is_requested: np.ndarray) -> np.ndarray:
    """Return a mask of the requested suffixes and the successors they are induced from, up to the next S-type one."""
    is_needed = is_requested.copy()
    frontier = np.flatnonzero(is_requested[:-1] & ~is_requested[1:])
    while len(frontier):
        frontier = frontier[~is_s_type[frontier] & ~is_needed[frontier + 1]] + 1
        is_needed[frontier] = True
    return is_needed


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least `depth` bytes long."""
    # The sentinel bytes 0, 1 end the last successor chain with an S-type suffix, and the zeros pad it to `depth`.
    data = np.concatenate([data, np.array([0, 1], np.uint8), np.zeros(depth, np.uint8)])
    is_requested = np.zeros(len(data), bool)
    is_requested[starts] = True
    is_s_type = is_s_type_suffix(data)
    prefixes = sliding_window_view(data, depth)
    is_needed = _needed_suffixes(is_s_type, is_requested)
    is_induced = is_needed & ~is_s_type
    s_buckets = dict(_bucket_by_first_byte(data, np.flatnonzero(is_needed & is_s_type)))

    empty = np.empty(0, np.int64)
    sorted_buckets = [empty]
    l_buckets = defaultdict(list)
    for byte in range(256):
        if byte not in l_buckets and byte not in s_buckets:
            continue
        # L-type suffixes come first in a bucket. Those that repeat the first byte are induced from the same bucket.
        l_groups = [np.concatenate([empty, *l_buckets.pop(byte, [])])]
        while len(l_groups[-1]):
            prev = l_groups[-1] - 1
            l_groups.append(prev[is_induced[prev] & (data[prev] == byte)])
        s_suffixes = s_buckets.get(byte, empty)
        s_order = np.argsort(
            prefixes[s_suffixes].view(f"V{depth}").ravel(), kind="stable"
        )
        bucket = np.concatenate([*l_groups, s_suffixes[s_order]])
        prev = bucket - 1
        for target_byte, suffixes in _bucket_by_first_byte(
            data, prev[is_induced[prev] & (data[prev] > byte)]
        ):
            l_buckets[target_byte].append(suffixes)
        sorted_buckets.append(bucket[is_requested[bucket]])
    return np.concatenate(sorted_buckets)


def adjacent_common_prefixes(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in `suffix_array`, capped at `depth`."""
    prefixes = sliding_window_view(data, depth)
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for start in range(0, len(lcp), _COMPARE_BATCH_SIZE):
        block = prefixes[suffix_array[start : start + _COMPARE_BATCH_SIZE + 1]]
        differs = block[1:] != block[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + len(first_diff)] = np.where(
            (first_diff == 0) & ~differs[:, 0], depth, first_diff
        )
    return lcp
