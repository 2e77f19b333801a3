"""Detect benchmark passages in training documents using spaced-seed hashing, which tolerates word substitutions.

A mask such as `11001010011` hashes only the words at its 1 positions (Ma et al., "PatternHunter", 2002). When a
document and a benchmark item share a seed, they are aligned on it and compared word by word.

A bounded-size Bloom filter of the benchmark's seeds rules out nearly all documents without a shuffle. The remaining
seeds are joined with the benchmark's, so the result is exact regardless of benchmark size.

A phrase common to many items would align each of them with every document that contains it. These hot seeds are
therefore extended with one nearby word, chosen from each item's rarest so that no overlap is missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import arrays
from hazecast.llm.batches import rebatch_by_text_bytes, sanitize_text
from hazecast.llm.tables import (
    ROW_KEY,
    Store,
    interim_tables,
    join_on_row_key,
    materialize,
    select_keyed_texts,
    passthrough_columns,
    restore_doc_id,
    repartition_if_small,
)
from hazecast.llm.words import LETTER_OR_DIGIT, masked_hashes, split_words

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 2**28
# Each Bloom filter probe takes its bit index from the seed hash, shifted right by one of these amounts.
_PROBE_SHIFTS = (0, 18, 36)

_ITEM_KEY = ("item", "item_words")
_SEEDED_SCHEMA = "words array<long>, seeds array<struct<seed: long, place: int>>"
_OVERLAPS_SCHEMA = "doc_id long, text_hash int, item long, start_word long, end_word long, item_word long, n_matching long"


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap where at most `substitutions` of `window` consecutive words differ or are out of bounds.

    An item shorter than `window - substitutions` words must match in full, and one shorter than every mask cannot be
    detected. The `masks` must be lossless: for any placement of the substitutions, some mask must avoid them all.
    The defaults are the three highest-weight masks found by a search for 12 matching words out of 15.

    Seeds that occur more than `seed_places` times in the benchmark are extended. This only affects performance.
    """

    window: int = 15
    substitutions: int = 3
    masks: tuple[str, ...] = ("111111", "11001010011", "101001100101")
    seed_places: int = 16

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of zeros and ones, and starts and ends with a one."
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if all(
                mask & sum(1 << position for position in substituted_positions)
                for mask in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss some overlaps with {self.substitutions} substitutions."
                )

    @property
    def earliest_window(self) -> int:
        """Start offset of the earliest window that can contain a seed, relative to the seed's position."""
        return min(map(len, self.masks)) - self.window


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray | None) -> np.ndarray:
    """Return the indices of seeds that may be in the Bloom filter, or all indices if there is no filter."""
    indices = np.arange(len(seeds))
    for shift in () if bloom is None else _PROBE_SHIFTS:
        bit_indices = (seeds >> shift & 8 * len(bloom) - 1).view(np.int64)
        hits = np.flatnonzero(
            bloom[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        )
        seeds, indices = seeds[hits], indices[hits]
    return indices


def _extract_seeds(
    rule: OverlapRule, bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its hashed `words` and the `seeds` that pass the Bloom filter. Drop rows with no such seeds."""
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(pc.utf8_lower(batch["text"]), LETTER_OR_DIGIT)
        hashes, candidates = words.hashes(), []
        for mask_idx, mask in enumerate(rule.masks):
            offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
            seeds = arrays.mix64(masked_hashes(hashes, offsets) + np.uint64(mask_idx))
            positions = _probe_bloom_filter(seeds, bloom and bloom.value)
            row_indices = np.searchsorted(words.bounds, positions, "right") - 1
            in_bounds = positions + len(mask) <= words.bounds[row_indices + 1]
            candidates.append(
                np.stack(
                    [
                        seeds[positions].view(np.int64),
                        positions - words.bounds[row_indices],
                        row_indices,
                    ]
                )[:, in_bounds]
            )
        candidates = np.concatenate(candidates, axis=1)
        seeds, positions, row_indices = candidates[
            :, np.argsort(candidates[2], kind="stable")
        ]
        seed_counts = np.bincount(row_indices, minlength=len(batch))
        seed_structs = pa.StructArray.from_arrays(
            [pa.array(seeds), pa.array(positions, pa.int32())], ["seed", "place"]
        )
        rows = batch.drop_columns("text").append_column(
            "words", arrays.to_list_array(hashes.view(np.int64), words.bounds)
        )
        yield rows.append_column(
            "seeds",
            arrays.to_list_array(seed_structs, arrays.lengths_to_offsets(seed_counts)),
        ).filter(seed_counts > 0)


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build the Bloom filter as a byte array capped at 32 MiB. Larger benchmarks only raise the false positive rate."""
    n_bits = min(
        max(1 << (seeds_df.count() * _FILTER_BITS_PER_SEED).bit_length(), 64),
        _MAX_FILTER_BITS,
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    bits_by_block = seeds_df.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("place")
    )
    blocks = bits_by_block.agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
    ).toArrow()
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[blocks["place"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom.view(np.uint8)


def _extend_hot_seeds(
    texts_df: DataFrame, keys: Sequence[str], hot_seeds_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Expand each hot seed into extended seeds (`longer`), one per word `offset` that shares a window with it."""
    seeds_df = texts_df.select(*keys, F.inline("seeds")).join(
        hot_seeds_df, "seed", "left_semi"
    )
    seeds_by_text_df = seeds_df.groupBy(*keys).agg(
        F.collect_list(F.struct("seed", "place")).alias("seeds")
    )
    offsets = F.sequence(F.lit(rule.earliest_window), F.lit(rule.window - 1))

    def add_context_words(seed: Column) -> Column:
        context_words = F.transform(
            offsets,
            lambda offset: F.struct(offset, F.get("words", seed["place"] + offset)),
        )
        return seed.withField(
            "nearby", context_words.cast("array<struct<offset: int, word: long>>")
        )

    seeds_df = seeds_by_text_df.join(texts_df.drop("seeds"), list(keys)).select(
        *keys, F.inline(F.transform("seeds", add_context_words))
    )
    context_df = seeds_df.select(*keys, "seed", "place", F.inline("nearby")).where(
        "word IS NOT NULL"
    )
    return context_df.withColumn("longer", F.xxhash64("seed", "offset", "word"))


def _select_rarest_seeds(extended_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Select the k + 1 rarest extended seeds in each window around an item's seed, where k mismatches are allowed."""
    counted_df = extended_df.join(extended_df.groupBy("longer").count(), "longer")
    ranked = F.sort_array(F.collect_list(F.struct("count", "offset", "longer"))).alias(
        "ranked"
    )
    min_matches = F.least("item_words", F.lit(rule.window - rule.substitutions))

    def select_rarest_in_window(start: Column) -> Column:
        window_entries = F.filter(
            "ranked",
            lambda entry: entry["offset"].between(start, start + rule.window - 1),
        )
        return F.slice(
            window_entries["longer"],
            1,
            F.greatest(F.size(window_entries) - min_matches + 1, F.lit(0)),
        )

    rarest_seeds = F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(rule.earliest_window), F.lit(0)),
                select_rarest_in_window,
            )
        )
    )
    seeds_df = counted_df.groupBy(*_ITEM_KEY, "seed", "place").agg(ranked)
    return seeds_df.select(*_ITEM_KEY, "place", F.explode(rarest_seeds).alias("longer"))


def _find_seed_hits(
    candidates_df: DataFrame, items: DataFrame, rule: OverlapRule, store: Store
) -> DataFrame:
    """Join documents and items on seed, returning each hit's position in the document (`place`) and item (`item_place`)."""
    doc_seeds_df = candidates_df.select(*ROW_KEY, F.inline("seeds"))
    item_seeds_df = items.select(*_ITEM_KEY, F.inline("seeds"))
    hot_seeds_df = (
        item_seeds_df.groupBy("seed").count().where(F.col("count") > rule.seed_places)
    )
    if not hot_seeds_df.isEmpty():
        hot_seeds_df = store(hot_seeds_df)

        def replace_hot_seeds(seeds_df: DataFrame, extended_df: DataFrame) -> DataFrame:
            extended_df = extended_df.withColumn("seed", F.col("longer")).select(
                *seeds_df.columns
            )
            return seeds_df.join(hot_seeds_df, "seed", "left_anti").unionByName(
                extended_df
            )

        doc_seeds_df = replace_hot_seeds(
            doc_seeds_df, _extend_hot_seeds(candidates_df, ROW_KEY, hot_seeds_df, rule)
        )
        item_seeds_df = replace_hot_seeds(
            item_seeds_df,
            store(
                _select_rarest_seeds(
                    store(_extend_hot_seeds(items, _ITEM_KEY, hot_seeds_df, rule)), rule
                )
            ),
        )
    return doc_seeds_df.join(
        item_seeds_df.withColumnRenamed("place", "item_place"), "seed"
    )


def _alignments(
    candidates_df: DataFrame, items: DataFrame, hits_df: DataFrame
) -> DataFrame:
    """Return each distinct document-item alignment implied by a seed hit, with the aligned words from both sides."""
    shift = F.col("place") - F.col("item_place")
    starts = [
        F.greatest(shift, F.lit(0)).alias("doc_from"),
        F.greatest(-shift, F.lit(0)).alias("item_from"),
    ]
    aligned_df = hits_df.select(*ROW_KEY, "item", "item_words", *starts).distinct()
    doc_slice = F.slice(
        "words", F.col("doc_from") + 1, F.col("item_words") - F.col("item_from")
    )
    aligned_df = aligned_df.join(candidates_df.drop("seeds"), list(ROW_KEY)).withColumn(
        "words", doc_slice
    )
    item_slice = F.slice("faced", F.col("item_from") + 1, F.size("words"))
    return aligned_df.join(
        items.select("item", F.col("words").alias("faced")), "item"
    ).withColumn("faced", item_slice)


def _verify_alignments(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the spans in each alignment that satisfy `rule`, trimmed to their first and last matching words."""
    for batch in batches:
        words, row_offsets = arrays.flatten_lists(batch["words"])
        match_positions = np.flatnonzero(
            words == arrays.flatten_lists(batch["faced"])[0]
        )
        row_indices = np.searchsorted(row_offsets, match_positions, "right") - 1
        min_matches = np.minimum(
            batch["item_words"].to_numpy(), rule.window - rule.substitutions
        )[row_indices]
        # Add one window of padding between alignments so that no span crosses an alignment boundary.
        padded_positions = match_positions + row_indices * rule.window
        last_indices = np.arange(len(padded_positions)) + min_matches - 1
        first_indices = np.flatnonzero(last_indices < len(padded_positions))
        first_indices = first_indices[
            padded_positions[last_indices[first_indices]]
            - padded_positions[first_indices]
            < rule.window
        ]
        starts, ends = arrays.merge_spans(
            padded_positions[first_indices],
            padded_positions[last_indices[first_indices]] + 1,
        )
        first_indices = np.searchsorted(padded_positions, starts)
        stop_indices = np.searchsorted(padded_positions, ends)
        rows, span_offsets = (
            batch.drop_columns(["words", "faced"]).take(row_indices[first_indices]),
            match_positions[first_indices],
        )
        span_offsets = span_offsets - row_offsets[row_indices[first_indices]]
        start_words = rows["doc_from"].to_numpy() + span_offsets
        yield pa.record_batch(
            {
                **{name: rows[name] for name in (*ROW_KEY, "item")},
                "start_word": start_words,
                "end_word": start_words + ends - starts,
                "item_word": rows["item_from"].to_numpy() + span_offsets,
                "n_matching": stop_indices - first_indices,
            }
        )


def _compute_overlaps(
    docs_df: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = docs_df.sparkSession
    with interim_tables(spark) as store:
        texts_df = benchmark.select(
            F.col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
        items_df = texts_df.mapInArrow(
            partial(_extract_seeds, rule, None), f"item_id long, {_SEEDED_SCHEMA}"
        )
        items_df = store(
            items_df.withColumns(
                {"item": F.monotonically_increasing_id(), "item_words": F.size("words")}
            )
        )
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(items_df.select(F.inline("seeds")))
        )

        texts_df = repartition_if_small(select_keyed_texts(docs_df)).withColumn(
            "text", sanitize_text()
        )
        candidates_df = texts_df.mapInArrow(
            partial(_extract_seeds, rule, bloom),
            f"doc_id long, text_hash int, {_SEEDED_SCHEMA}",
        )
        candidates_df = store(candidates_df.dropDuplicates(list(ROW_KEY)))
        bloom.unpersist()
        aligned_df = _alignments(
            candidates_df,
            items_df,
            _find_seed_hits(candidates_df, items_df, rule, store),
        )
        overlaps_df = aligned_df.mapInArrow(
            partial(_verify_alignments, rule), _OVERLAPS_SCHEMA
        )
        return materialize(overlaps_df.join(items_df.select("item", "item_id"), "item"))


def find_overlaps(
    docs_df: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the passages that documents share with `benchmark`, a DataFrame with `item_id` and `text`.

    Each row has `doc_id`, `item_id`, the passage's `start_word` and `end_word` in the document, its start position in
    the item (`item_word`), and its matching word count (`n_matching`). Words are lowercased runs of letters and
    digits, indexed from 0.

    Null and empty texts never match, and long texts are not truncated. Both inputs are deduplicated on id and text,
    and ids may be null. A passage that matches several items produces one row per item. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    columns = ["item_id", "start_word", "end_word", "item_word", "n_matching"]
    return _compute_overlaps(docs_df, benchmark, rule).select(
        restore_doc_id(F.col("doc_id")).alias("doc_id"), *columns
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add the columns `contaminated`, `n_overlaps` and `n_matching` (the best overlap's matching word count).

    See `find_overlaps` for edge cases. Duplicate rows are preserved, and existing columns with these names are replaced.
    """
    aggregations = [
        F.count("*").alias("n_overlaps"),
        F.max("n_matching").alias("n_matching"),
    ]
    overlap_stats_df = (
        _compute_overlaps(docs_df, benchmark, rule).groupBy(*ROW_KEY).agg(*aggregations)
    )
    return join_on_row_key(docs_df, overlap_stats_df, "left").select(
        *passthrough_columns(docs_df, "contaminated", "n_overlaps", "n_matching"),
        overlap_stats_df["n_overlaps"].isNotNull().alias("contaminated"),
        *(
            F.coalesce(overlap_stats_df[name], F.lit(0)).alias(name)
            for name in ("n_overlaps", "n_matching")
        ),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows for which `find_overlaps` finds a match, leaving the remaining rows unchanged."""
    return join_on_row_key(
        docs_df,
        _compute_overlaps(docs_df, benchmark, rule).select(*ROW_KEY),
        "left_anti",
    )
