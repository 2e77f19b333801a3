"""Exact substring deduplication: find and remove repeated spans in a corpus using suffix arrays.

A window is a substring of `length` bytes within one document. Identical windows are adjacent in a suffix array, but the
array for a whole corpus does not fit in one task. Windows are therefore partitioned by their anchor (minimizer): the
short substring with the smallest hash. Identical windows share an anchor. Consecutive windows usually do too, so they
are shuffled together as one fragment.

1. Count the anchors. A fragment whose anchor occurs once needs no comparison, so its bytes are not shuffled.
2. Extract the remaining fragments. For hot anchors, merge identical fragments and split the rest further.
3. Build a suffix array for each block of anchors. A window is unique if it differs from both adjacent entries.
4. Join the unique windows back to their documents. All other windows are repeated.

A unique window belongs to one document, so results never fan out to the copies of a frequent passage. Hashes only
determine partitioning; equality is checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import arrays
from hazecast.llm.batches import rebatch_by_text_bytes, text_or_empty, rebatch_by_group
from hazecast.llm.suffix_array import adjacent_common_prefixes, sort_suffixes
from hazecast.llm.tables import (
    ROW_KEY,
    Store,
    interim_tables,
    join_on_row_key,
    materialize,
    select_keyed_texts,
    passthrough_columns,
    repartition_if_small,
)

_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**20
_SPLIT_FACTOR = 5

# A run of window starts is encoded as `start * _RUN_BASE + end`, as Spark aggregates a long much faster than a struct.
_RUN_BASE = 2**32
_RUNS_SCHEMA = "doc_id long, text_hash int, run long"
# `lead` is the anchor's offset in the fragment's first window. `copied` marks a fragment merged from duplicates.
_FRAGMENTS_SCHEMA = "anchor long, doc_id long, text_hash int, start long, lead long, copied boolean, fragment binary"


@dataclass(frozen=True)
class RepeatSettings:
    """`length` is the minimum repeat in bytes. `anchor_fragments` caps fragments per anchor and only affects cost."""

    length: int = 200
    anchor_fragments: int = 2048

    def __post_init__(self):
        if self.length < 8:
            raise ValueError("Repeats must be at least 8 bytes long.")

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: the largest power of two not exceeding a third of the window length, with a minimum of 8."""
        return max(8, 1 << (self.length // 3).bit_length() - 1)

    @property
    def anchor_places(self) -> int:
        return self.length - self.anchor_bytes + 1


def _split_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, settings: RepeatSettings
) -> np.ndarray:
    """Split each segment's windows into runs that share an anchor, as rows of (anchor, segment, start, end, lead)."""
    hashes = arrays.mix64(arrays.sliding_uint64_view(data))
    span = 8
    while span < settings.anchor_bytes:
        hashes = (
            hashes[:-span] * (arrays.GOLDEN_GAMMA + np.uint64(2 * span)) + hashes[span:]
        )
        span *= 2
    # Store the position in the low bits so that the sliding minimum breaks ties by leftmost position.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < settings.anchor_places:
        step = min(span, settings.anchor_places - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    window_ends = offsets[1:] - settings.length + 1
    boundaries = np.union1d(
        arrays.find_run_offsets(minima), np.concatenate([offsets[:-1], window_ends])
    )
    segment_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[segment_ids]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    segment_ids = segment_ids[in_bounds]
    anchor_pos = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
    bases = offsets[segment_ids]
    return np.column_stack(
        [
            hashes[anchor_pos].view(np.int64),
            segment_ids,
            starts - bases,
            ends - bases,
            anchor_pos - starts,
        ]
    )


def _compute_anchor_runs(
    texts: list[bytes], ranges: Iterable[tuple[int, int, int]], settings: RepeatSettings
) -> np.ndarray:
    """Return run columns (anchor, text index, start, end, lead) for window-start ranges (text index, start, end)."""
    segments = [
        (
            text_idx,
            segment_start,
            min(segment_start + _HASH_BATCH_SIZE, end) + settings.length - 1,
        )
        for text_idx, start, end in ranges
        for segment_start in range(start, end, _HASH_BATCH_SIZE)
    ]
    text_indices, starts, ends = np.array(segments, np.int64).reshape(-1, 3).T
    run_batches = [np.empty((0, 5), np.int64)]
    for batch_slice in arrays.balanced_slices(ends - starts, 2 * _HASH_BATCH_SIZE):
        data = np.frombuffer(
            b"".join(texts[i][start:end] for i, start, end in segments[batch_slice]),
            np.uint8,
        )
        runs = _split_anchor_runs(
            data,
            arrays.lengths_to_offsets(ends[batch_slice] - starts[batch_slice]),
            settings,
        )
        runs[:, 2:4] += starts[batch_slice][runs[:, 1], None]
        runs[:, 1] = text_indices[batch_slice][runs[:, 1]]
        run_batches.append(runs)
    return np.concatenate(run_batches).T


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _list_anchors(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        texts = _to_utf8_bytes(batch["text"])
        full_ranges = (
            (text_idx, 0, len(text) - settings.length + 1)
            for text_idx, text in enumerate(texts)
        )
        anchors, text_indices, starts, ends, _ = _compute_anchor_runs(
            texts, full_ranges, settings
        )
        keys = {name: batch[name].take(text_indices) for name in ROW_KEY}
        yield pa.record_batch(
            {"anchor": anchors, **keys, "run": starts * _RUN_BASE + ends}
        )


def _find_singleton_runs(texts_df: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the runs of windows whose anchor occurs exactly once in the corpus."""
    anchors_df = repartition_if_small(texts_df).mapInArrow(
        partial(_list_anchors, settings), f"anchor long, {_RUNS_SCHEMA}"
    )
    first_values = [F.first(name).alias(name) for name in (*ROW_KEY, "run")]
    return (
        anchors_df.groupBy("anchor")
        .agg(F.count("*").alias("runs"), *first_values)
        .where("runs = 1")
    )


def _group_runs_by_document(runs_df: DataFrame) -> DataFrame:
    return (
        runs_df.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def _complement_runs(
    runs: np.ndarray, num_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the ranges not covered by a document's sorted runs."""
    starts = np.concatenate([[0], runs % _RUN_BASE])
    ends = np.concatenate([runs // _RUN_BASE, [num_windows]])
    return starts[starts < ends], ends[starts < ends]


def _extract_fragments(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the fragments outside the singleton runs, deduplicating them within each batch."""
    for batch in rebatch_by_text_bytes(batches):
        texts, (runs, offsets) = _to_utf8_bytes(batch["text"]), arrays.flatten_lists(
            batch["runs"]
        )
        ranges = (
            (text_idx, int(start), int(end))
            for text_idx, (text, singleton_runs) in enumerate(
                zip(texts, np.split(runs, offsets[1:-1]))
            )
            for start, end in zip(
                *_complement_runs(singleton_runs, len(text) - settings.length + 1)
            )
        )
        anchors, text_indices, starts, ends, anchor_offsets = _compute_anchor_runs(
            texts, ranges, settings
        )
        first_seen: dict[bytes, int] = {}
        spans = enumerate(zip(text_indices, starts, ends + settings.length - 1))
        first_indices = [
            first_seen.setdefault(texts[text_idx][start:end], i)
            for i, (text_idx, start, end) in spans
        ]
        distinct_indices = np.fromiter(first_seen.values(), np.int64)
        yield pa.record_batch(
            {
                "anchor": anchors[distinct_indices],
                **{
                    name: batch[name].take(text_indices[distinct_indices])
                    for name in ROW_KEY
                },
                "start": starts[distinct_indices],
                "lead": anchor_offsets[distinct_indices],
                "copied": np.bincount(np.array(first_indices, np.int64))[
                    distinct_indices
                ]
                > 1,
                "fragment": pa.array(list(first_seen), pa.binary()),
            }
        )


def _deduplicate_fragments(fragments_df: DataFrame) -> DataFrame:
    has_duplicates = ((F.count("*") > 1) | F.bool_or("copied")).alias("copied")
    first_values = [F.first(name).alias(name) for name in (*ROW_KEY, "start", "lead")]
    return fragments_df.groupBy("anchor", "fragment").agg(has_duplicates, *first_values)


def _split_fragments(
    fragments_df: DataFrame, max_windows: int, length: int
) -> DataFrame:
    """Split fragments into subfragments of at most `max_windows` windows, keyed by longer anchors.

    Identical windows have their anchor at the same offset, so offsets are bucketed into bands of width `max_windows`.
    The bytes around the anchor that are covered at every offset in a band become the new anchor.
    """
    lead = F.col("lead")
    last_lead = lead - (F.length("fragment") - length)
    banded_df = fragments_df.withColumn(
        "band",
        F.explode(
            F.sequence(F.floor(last_lead / max_windows), F.floor(lead / max_windows))
        ),
    )
    band_min = F.col("band") * max_windows
    band_max = (F.col("band") + 1) * max_windows - 1
    max_lead = F.least(lead, band_max)
    min_lead = F.greatest(last_lead, band_min)
    shared_bytes = F.substring(
        "fragment", (lead - band_min + 1).cast("int"), length - max_windows + 1
    )
    subfragment = F.substring(
        "fragment",
        (lead - max_lead + 1).cast("int"),
        (length + max_lead - min_lead).cast("int"),
    )
    return banded_df.select(
        F.xxhash64("anchor", "band", shared_bytes).alias("anchor"),
        *ROW_KEY,
        (F.col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        "copied",
        subfragment.alias("fragment"),
    )


def _split_hot_anchors(
    fragments_df: DataFrame, settings: RepeatSettings, store: Store
) -> DataFrame:
    """Split hot anchors until none remain. At worst, an anchor grows to a full window, whose duplicates are merged."""
    completed_dfs = []
    max_windows = settings.anchor_places
    while max_windows > 1:
        hot_anchors_df = store(
            fragments_df.groupBy("anchor")
            .count()
            .where(F.col("count") > settings.anchor_fragments)
        )
        if hot_anchors_df.isEmpty():
            break
        max_windows = max(max_windows // _SPLIT_FACTOR, 1)
        completed_dfs.append(fragments_df.join(hot_anchors_df, "anchor", "left_anti"))
        split_df = _split_fragments(
            fragments_df.join(hot_anchors_df, "anchor", "left_semi"),
            max_windows,
            settings.length,
        )
        fragments_df = store(_deduplicate_fragments(split_df))
    return reduce(DataFrame.unionByName, completed_dfs, fragments_df)


def _find_unique_runs_in_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    encoded = block["fragment"].dictionary_encode()
    _, first_indices, counts = np.unique(
        encoded.indices.to_numpy(), return_index=True, return_counts=True
    )
    is_singleton = (counts == 1) & ~block["copied"].to_numpy(zero_copy_only=False)[
        first_indices
    ]
    data, offsets = arrays.flatten_bytes(encoded.dictionary)
    window_counts = np.diff(offsets) - length + 1

    suffix_array = sort_suffixes(
        data, arrays.concat_ranges(offsets[:-1], window_counts), length
    )
    duplicate_ranks = np.flatnonzero(
        adjacent_common_prefixes(data, suffix_array, length) == length
    )
    is_unique = np.zeros(len(data), bool)
    is_unique[
        arrays.concat_ranges(offsets[:-1][is_singleton], window_counts[is_singleton])
    ] = True
    is_unique[suffix_array[duplicate_ranks]] = is_unique[
        suffix_array[duplicate_ranks + 1]
    ] = False

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    fragment_indices = np.searchsorted(offsets, starts, "right") - 1
    source_rows = block.select([*ROW_KEY, "start"]).take(
        first_indices[fragment_indices]
    )
    shift = source_rows["start"].to_numpy() - offsets[fragment_indices]
    return source_rows.select(ROW_KEY).append_column(
        "run", pa.array((starts + shift) * _RUN_BASE + ends + shift)
    )


def _find_unique_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that occur exactly once, using a suffix array for each block of anchors."""
    for batch, group_offsets in rebatch_by_group(batches, ["anchor"]):
        group_bytes = np.add.reduceat(
            pc.binary_length(batch["fragment"]).to_numpy(), group_offsets[:-1]
        )
        for groups in arrays.balanced_slices(group_bytes, _SORT_BATCH_SIZE):
            yield _find_unique_runs_in_block(
                batch[group_offsets[groups.start] : group_offsets[groups.stop]], length
            )


def _find_unique_windows(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return, for each row key, the sorted `runs` of windows that occur exactly once in the corpus."""
    texts_df = select_keyed_texts(docs)
    with interim_tables(docs.sparkSession) as store:
        singletons_df = store(
            _group_runs_by_document(_find_singleton_runs(texts_df, settings))
        )
        joined_df = texts_df.join(singletons_df.hint("merge"), list(ROW_KEY), "left")
        fragments_df = store(
            joined_df.mapInArrow(
                partial(_extract_fragments, settings), _FRAGMENTS_SCHEMA
            )
        )
        blocks_df = (
            _split_hot_anchors(fragments_df, settings, store)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        unique_df = blocks_df.mapInArrow(
            partial(_find_unique_runs, settings.length), _RUNS_SCHEMA
        )
        grouped = (
            singletons_df.union(unique_df.select(*ROW_KEY, F.array("run")))
            .repartition(*ROW_KEY)
            .groupBy(*ROW_KEY)
        )
        return materialize(
            grouped.agg(F.sort_array(F.flatten(F.collect_list("runs"))).alias("runs"))
        )


def _split_text(
    text: bytes, unique_runs: np.ndarray, length: int
) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Return the spans covered by repeated windows and the text segments outside them."""
    starts, ends = _complement_runs(unique_runs, len(text) - length + 1)
    if not len(starts):
        return [], [text]
    starts, ends = (
        offsets.tolist() for offsets in arrays.merge_spans(starts, ends + length - 1)
    )
    return list(zip(starts, ends)), [
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    ]


def _span_removal_column(
    text: Column, unique_runs: Column, length: int, drop_partial_chars: bool
) -> Column:
    """Build a struct column of the removed `spans` and the `kept` bytes. `kept` is null if nothing was removed."""
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        runs, offsets = arrays.flatten_lists(runs)
        rows = []
        for text, doc_runs in zip(
            texts.cast(pa.large_binary()), np.split(runs, offsets[1:-1])
        ):
            spans, segments = _split_text(text.as_py(), doc_runs, length)
            if spans and drop_partial_chars:
                segments = [
                    segment.decode(errors="ignore").encode() for segment in segments
                ]
            rows.append((spans, b"".join(segments) if spans else None))
        return pa.array(
            rows, pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])
        )

    return F.arrow_udf(
        remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )(text_or_empty(text), unique_runs)


def _with_span_removal(
    docs: DataFrame,
    settings: RepeatSettings,
    drop_partial_chars: bool,
    *replaced_cols: str,
) -> DataFrame:
    unique_df = _find_unique_windows(docs, settings).hint("merge")
    removal = _span_removal_column(
        docs["text"], unique_df["runs"], settings.length, drop_partial_chars
    )
    row = F.struct(*passthrough_columns(docs, *replaced_cols))
    return join_on_row_key(docs, unique_df, "left").select(
        row.alias("row"), removal.alias("cut")
    )


def find_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add `repeated_spans` (maximal runs of repeated bytes, as `start` and `end`) and `kept_bytes` (all other bytes).

    A UTF-8 byte is repeated if a window covering it also occurs elsewhere, including in the same document. Windows may
    overlap but never cross document boundaries. Every occurrence is marked, so no tie-breaking is needed.

    Null text is treated as empty, and long text is never truncated. Duplicate rows count as repeats of each other, and
    null or duplicate IDs do not affect the result. Existing columns with the two output names are replaced, and all
    others pass through. Empty input returns no rows.
    """
    kept_bytes = F.coalesce("cut.kept", text_or_empty("row.text").cast("binary"))
    spans_df = _with_span_removal(docs, settings, False, "repeated_spans", "kept_bytes")
    return spans_df.select(
        "row.*",
        F.col("cut.spans").alias("repeated_spans"),
        kept_bytes.alias("kept_bytes"),
    )


def remove_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, along with any character split by a span boundary.

    All rows and columns are preserved. Fully repeated text becomes empty, and null text stays null.
    """
    text = F.coalesce(F.col("cut.kept").cast("string"), "row.text")
    return (
        _with_span_removal(docs, settings, True)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
