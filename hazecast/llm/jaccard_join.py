"""Exact n-gram Jaccard self-join using prefix filtering under multiple global token orderings.

Under any global token ordering, two sufficiently similar sets share a token in their prefixes. A pair is therefore
verified only if its prefixes overlap under every ordering (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). The job runs in four stages, none of which materializes candidate pairs as rows:

1. Count each document's singleton shingles (those in no other document). They sort first by frequency, so a document
   whose prefix holds only singletons has no match. This prunes most of a corpus, shuffling a few bytes per shingle.
2. Deduplicate the remaining sets and sort each by exact shingle frequency. Then merge the variants of each template:
   sets of equal size that differ only in singleton shingles.
3. Partition the sets into bounded blocks. A set is compared with another block only if they share a prefix token.
4. For each pair of blocks (a tile), intersect the filters of all orderings and verify the remaining candidates. Each
   tile returns link counts and a spanning forest, and the forests are merged into connected components.

Shingles are compared by 64-bit hash. Counting links among near duplicates that survive stage 2 takes quadratic time,
but the work is distributed across small tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm import arrays
from hazecast.llm.batches import rebatch_by_text_bytes, rebatch_by_group
from hazecast.llm.tables import (
    ROW_KEY,
    Store,
    interim_tables,
    materialize,
    select_keyed_texts,
    passthrough_columns,
    restore_doc_id,
    row_key,
    repartition_if_small,
)
from hazecast.llm.words import NOT_BLANK, shingle_hashes, split_words
from hazecast.operators.components import connected_components
from hazecast.session import estimated_bytes

_PACKED_SCHEMA = "bucket long, owners binary, values binary"
# Approximate input bytes per bucket. Small buckets reduce partition skew.
_BUCKET_BYTES = 2**19
_MIN_BUCKETS, _MAX_BUCKETS = 2**8, 2**28
_ENTRIES_PER_BATCH = 2**20
_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard self-join.

    Documents are linked when the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`.
    The number of token orderings (`orders`) and the per-block limits affect performance only, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_sets: int = 128
    block_shingles: int = 2**19

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.orders, self.block_sets) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes must be positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size):
        """Return the prefix length that guarantees a shared token with every match. Accepts an array or a Column."""
        numerator, denominator = self.ratio
        slack = size * (denominator - numerator)
        return (slack - slack % denominator) / denominator + 1


def _build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    hashes, offsets = shingle_hashes(
        split_words(pc.ascii_lower(texts), NOT_BLANK), size
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    run_starts = arrays.find_run_offsets(
        hashes, arrays.offsets_to_parent_indices(offsets)
    )[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


def _pack(
    hashes: np.ndarray, num_buckets: int, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Bucket (document id, 32-bit value) entries by `hashes` and pack each bucket into a single row."""
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.find_run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
            "owners": arrays.to_binary_array(doc_ids[order], offsets),
            "values": arrays.to_binary_array(values.astype(np.uint32)[order], offsets),
        }
    )


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of bucket ids, document ids and values in bounded chunks, never splitting a bucket."""
    for batch, group_offsets in rebatch_by_group(batches, ["bucket"]):
        entry_counts = pc.binary_length(batch["values"]).to_numpy() // 4
        for chunk in arrays.balanced_slices(
            np.add.reduceat(entry_counts, group_offsets[:-1]), _ENTRIES_PER_BATCH
        ):
            row_slice = slice(group_offsets[chunk.start], group_offsets[chunk.stop])
            doc_ids, values = (
                arrays.flatten_bytes(batch[name][row_slice])[0]
                for name in ("owners", "values")
            )
            bucket_ids = np.repeat(
                batch["bucket"][row_slice].to_numpy(), entry_counts[row_slice]
            )
            yield bucket_ids, doc_ids.view(np.int64), values.view(np.uint32)


def _bucket_shingles(
    size: int, num_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket the shingles of each batch by hash.

    Two occurrences are enough to show that a shingle is shared, so each batch emits at most two to avoid hot keys.
    """
    for batch in rebatch_by_text_bytes(batches):
        hashes, offsets = _build_shingle_sets(batch["text"], size)
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        keep_mask = np.ones(len(hashes), bool)
        keep_mask[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = False
        hashes = hashes[keep_mask]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[keep_mask]
        yield _pack(hashes, num_buckets, doc_ids, hashes)


def _count_singletons_in_buckets(
    num_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each document's shingles that occur once in their bucket, then rebucket the counts by document id."""
    for bucket_ids, doc_ids, shingles in _unpack_buckets(batches):
        keys = bucket_ids << 32 | shingles
        order = np.argsort(keys)
        run_offsets = arrays.find_run_offsets(keys[order])
        doc_ids, counts = np.unique(
            doc_ids[order[run_offsets[:-1][np.diff(run_offsets) == 1]]],
            return_counts=True,
        )
        yield _pack(arrays.mix64(doc_ids.view(np.uint64)), num_buckets, doc_ids, counts)


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, doc_ids, counts in _unpack_buckets(batches):
        encoded = pa.array(doc_ids).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
        yield pa.record_batch({"doc_id": encoded.dictionary, "lone": totals})


def _count_singleton_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Return a lower bound on the singleton shingle count per `doc_id`. Truncated hashes can only undercount."""

    def partition_by_bucket(packed: DataFrame) -> DataFrame:
        return packed.repartition("bucket").sortWithinPartitions("bucket")

    num_buckets = min(
        max(estimated_bytes(texts) // _BUCKET_BYTES, _MIN_BUCKETS), _MAX_BUCKETS
    )
    shingles = repartition_if_small(texts).mapInArrow(
        partial(_bucket_shingles, size, num_buckets), _PACKED_SCHEMA
    )
    counts = partition_by_bucket(shingles).mapInArrow(
        partial(_count_singletons_in_buckets, num_buckets), _PACKED_SCHEMA
    )
    totals = partition_by_bucket(counts).mapInArrow(
        _sum_counts, "doc_id long, lone long"
    )
    # Exclude duplicate ids, since their counts can't be attributed to individual rows.
    return totals.join(
        texts.groupBy("doc_id").count().where("count > 1"), "doc_id", "left_anti"
    )


def _describe_sets(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the size and digest of each document's shingle set, including the shingles only if a match is possible."""
    for batch in rebatch_by_text_bytes(batches):
        hashes, offsets = _build_shingle_sets(batch["text"], settings.shingle_words)
        sizes = np.diff(offsets)
        output_lengths = sizes * (
            batch["lone"].fill_null(0).to_numpy() < settings.prefix_length(sizes)
        )
        shingles = hashes[arrays.concat_ranges(offsets[:-1], output_lengths)].view(
            np.int64
        )
        digests = [
            xxhash.xxh3_128_digest(doc_hashes.tobytes())
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ROW_KEY},
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": arrays.to_list_array(
                    shingles, arrays.lengths_to_offsets(output_lengths)
                ),
            }
        )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    grouped = doc_sets.where(F.size("shingles") > 0).groupBy("digest", "size")
    grouped = grouped.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
    )
    return grouped.withColumn("set_id", F.monotonically_increasing_id())


def _order_by_frequency(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's shared `shingles` (rarest first), their `frequencies`, and how many are in its `prefix`."""
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    ranked = F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
        "ranked"
    )
    ordered = (
        postings.join(shared, "shingle")
        .groupBy("set_id")
        .agg(ranked)
        .join(sets.drop("shingles"), "set_id")
    )
    prefix = (
        (settings.prefix_length(F.col("size")) - F.col("size") + F.size("ranked"))
        .cast("int")
        .alias("prefix")
    )
    columns = [
        F.col("ranked.shingle").alias("shingles"),
        F.col("ranked.frequency").alias("frequencies"),
        prefix,
    ]
    template_key = F.struct(
        "size",
        F.xxhash64("shingles").alias("hash"),
        F.hash("shingles").alias("other_hash"),
    )
    ordered = ordered.select(
        "set_id", "doc_id", "digest", "size", "copies", *columns
    ).where("prefix > 0")
    return ordered.withColumns(
        {"template": template_key, "shared": F.size("shingles").cast("long")}
    )


def _merge_variants(ordered_sets: DataFrame) -> DataFrame:
    """Keep the first set of each `template` as its representative. Any other set overlaps all variants equally."""
    representative = F.min(F.struct("doc_id", "set_id")).alias("first")
    common_columns = [
        F.first(name).alias(name)
        for name in ("size", "shingles", "frequencies", "prefix")
    ]
    merged = ordered_sets.groupBy("template").agg(
        representative, F.sum("copies").alias("copies"), *common_columns
    )
    return merged.select("*", "first.*").drop("first")


def _assign_blocks(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each set a `block` and collect its `probes`: the prefix tokens that also occur in another prefix.

    The blocking key is the set's prefix token with the highest load, which co-locates near duplicates. Tokens with
    too many sets for one block are salted across several.
    """
    weight = F.greatest(
        F.size("shingles") / settings.block_shingles, F.lit(1 / settings.block_sets)
    )
    # Integer weights make the load independent of summation order, so ties between tokens are deterministic.
    weight = F.ceil(weight * 2**20).alias("weight")
    postings = sets.select(
        "set_id",
        weight,
        F.explode(F.slice("shingles", 1, F.col("prefix"))).alias("shingle"),
    )
    token_loads = postings.groupBy("shingle").agg(
        F.sum("weight").alias("load"), F.count("*").alias("sets")
    )
    probes = postings.join(token_loads.where("sets > 1"), "shingle").groupBy("set_id")
    probes = probes.agg(
        F.max(F.struct("load", "shingle")).alias("top"),
        F.collect_list("shingle").alias("probes"),
    )
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("top.load") / 2**20))
    return probes.select(
        "set_id", "probes", F.xxhash64("top.shingle", salt).alias("block")
    )


def _replicate_to_tiles(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each set to every tile (`low`, `high`) that pairs its block with a block sharing one of its probes."""
    probes = blocks.select("set_id", "block", F.explode("probes").alias("shingle"))
    shingle_blocks = probes.select("shingle", F.col("block").alias("other")).distinct()
    tile_key = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    assignments = (
        probes.join(shingle_blocks, "shingle")
        .select("set_id", "block", *tile_key)
        .distinct()
    )
    replicated = assignments.join(sets.drop("template"), "set_id")
    return replicated.repartition("low", "high").sortWithinPartitions(
        "low", "high", "doc_id"
    )


def _prefix_overlap_matrix(
    set_indices: np.ndarray, tokens: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets in a tile that share a prefix token."""
    unique_tokens, token_ids = np.unique(tokens, return_inverse=True)
    width = min(max(_MATRIX_CELLS // num_sets, 1), len(unique_tokens))
    overlaps = np.zeros((num_sets, num_sets), bool)
    for start in range(0, len(unique_tokens), width):
        in_chunk = (token_ids >= start) & (token_ids < start + width)
        incidence = np.zeros((num_sets, width), np.float32)
        incidence[set_indices[in_chunk], token_ids[in_chunk] - start] = 1
        overlaps |= incidence @ incidence.T > 0
    return overlaps


def find_tile_candidates(tile: pa.RecordBatch, settings: JoinSettings) -> np.ndarray:
    """Return an upper-triangular mask of the pairs that pass the size filter and every ordering's prefix filter.

    The first ordering is by frequency. The others sort by log frequency, then by an ordering-specific hash.
    """
    sizes, blocks, (numerator, denominator) = (
        tile["size"].to_numpy(),
        tile["block"].to_numpy(),
        settings.ratio,
    )
    large_enough = sizes[:, None] * denominator >= sizes * numerator
    candidates = np.triu(large_enough & large_enough.T, 1)
    if tile["low"][0] != tile["high"][0]:
        candidates &= blocks[:, None] != blocks

    tokens, offsets = arrays.flatten_lists(tile["shingles"])
    set_indices = arrays.offsets_to_parent_indices(offsets)
    log_freqs = np.frexp(arrays.flatten_lists(tile["frequencies"])[0])[1].astype(
        np.uint64
    )
    prefix_indices = arrays.concat_ranges(offsets[:-1], tile["prefix"].to_numpy())
    keys = hashes = tokens.view(np.uint64)
    for ordering_index in range(settings.orders):
        if not candidates.any():
            break
        if ordering_index:
            # Tokens with colliding keys are treated as equal, which can add candidates but never lose a match.
            hashes = arrays.mix64(hashes + arrays.GOLDEN_GAMMA)
            keys = log_freqs << 58 | hashes >> 6
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                keys[start:end].sort()
        candidates &= _prefix_overlap_matrix(
            set_indices[prefix_indices], keys[prefix_indices], len(tile)
        )
    return candidates


def _verify_candidates(
    tile: pa.RecordBatch, candidates: np.ndarray, settings: JoinSettings
) -> np.ndarray:
    """Check the exact Jaccard similarity of each candidate pair and return the symmetric adjacency matrix."""
    sizes, (numerator, denominator), adjacency = (
        tile["size"].to_numpy(),
        settings.ratio,
        np.zeros_like(candidates),
    )
    tokens, offsets = arrays.flatten_lists(tile["shingles"])
    encoded = pa.array(tokens).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    lengths = np.diff(offsets)
    token_mask = np.zeros(len(encoded.dictionary), np.int32)
    for row in np.flatnonzero(candidates.any(axis=1)):
        cols = np.flatnonzero(candidates[row])
        row_tokens = token_ids[offsets[row] : offsets[row + 1]]
        token_mask[row_tokens] = 1
        hits = token_mask[token_ids[arrays.concat_ranges(offsets[cols], lengths[cols])]]
        overlap = np.add.reduceat(
            hits, arrays.lengths_to_offsets(lengths[cols])[:-1], dtype=np.int64
        )
        token_mask[row_tokens] = 0
        adjacency[row, cols] = (
            overlap * denominator >= (sizes[row] + sizes[cols] - overlap) * numerator
        )
    return adjacency | adjacency.T


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of a symmetric adjacency matrix to the lowest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _link_tiles(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield its tile-local component root and the number of documents it links to."""
    for batch, offsets in rebatch_by_group(batches, ["low", "high"]):
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tile = batch[start:end]
            if (
                len(tile) > 1
                and (candidates := find_tile_candidates(tile, settings)).any()
            ):
                adjacency = _verify_candidates(tile, candidates, settings)
                roots[start:end] = start + _find_component_roots(adjacency)
                link_counts[start:end] = adjacency @ tile["copies"].to_numpy()
        nodes = batch.select(["doc_id", "set_id"]).to_struct_array()
        yield pa.record_batch(
            {"node": nodes, "other": nodes.take(roots), "links": link_counts}
        ).filter(link_counts > 0)


def _link_templates(
    templates: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Compute link counts and connected components per `template`.

    `documents` is the template's document count, `links` counts each document's links to documents of other
    templates, and `least` is the minimum document id in the component.
    """
    tiles = _replicate_to_tiles(templates, store(_assign_blocks(templates, settings)))
    node_type = "struct<doc_id: long, set_id: long>"
    edges = store(
        tiles.mapInArrow(
            partial(_link_tiles, settings),
            f"node {node_type}, other {node_type}, links long",
        )
    )
    components = connected_components(edges).select("node.set_id", "component.doc_id")
    combined = templates.select(
        "set_id", "doc_id", "template", "copies", F.lit(0).alias("links")
    )
    combined = combined.unionByName(components, True).unionByName(
        edges.select("node.set_id", "links"), True
    )
    return combined.groupBy("set_id").agg(
        F.max("template").alias("template"),
        F.max("copies").alias("documents"),
        F.sum("links").alias("links"),
        F.min("doc_id").alias("least"),
    )


def _link_sets(sets: DataFrame, settings: JoinSettings, store: Store) -> DataFrame:
    """Return the `component_id` (minimum connected document id) and per-document `n_links` for each `digest`."""
    ordered_sets, (numerator, denominator) = (
        store(_order_by_frequency(sets, settings)),
        settings.ratio,
    )
    variants = ordered_sets.join(
        _link_templates(store(_merge_variants(ordered_sets)), settings, store),
        "template",
    )
    variants_match = (
        F.col("shared") * denominator
        >= (2 * F.col("size") - F.col("shared")) * numerator
    )
    link_count = F.col("links") + F.when(
        variants_match, F.col("documents") - F.col("copies")
    ).otherwise(0)
    cross_set_links = variants.select(
        "digest", "least", link_count.alias("links")
    ).where("links > 0")
    combined = cross_set_links.union(
        sets.select("digest", "doc_id", F.col("copies") - 1)
    )
    return combined.groupBy("digest").agg(
        F.min("least").alias("component_id"), F.sum("links").alias("n_links")
    )


def _compute_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = select_keyed_texts(docs)
    with interim_tables(docs.sparkSession) as store:
        with_counts = texts.join(
            store(_count_singleton_shingles(texts, settings.shingle_words)).hint(
                "merge"
            ),
            "doc_id",
            "left",
        )
        schema = (
            "doc_id long, text_hash int, size long, digest binary, shingles array<long>"
        )
        doc_sets = store(
            with_counts.mapInArrow(partial(_describe_sets, settings), schema)
        )
        # Materialize both sides so AQE can split partitions skewed by heavily duplicated texts.
        with_links = doc_sets.join(
            store(_link_sets(store(_deduplicate_sets(doc_sets)), settings, store)),
            "digest",
            "left",
        )
        return materialize(
            with_links.select(
                *ROW_KEY,
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size yields one
    shingle of all its words. `component_id` is the minimum id in the connected component, and `n_links` counts the
    other rows whose similarity is greater than or equal to the threshold.

    Null or blank texts have no shingles or links. Texts are never truncated. Duplicate rows link to each other, and
    rows that share an id are each compared by their own text. A row with a null id is linked like any other, but
    `component_id` is null only if the component has no non-null id. Other columns are ignored, and empty input
    returns no rows.
    """
    id_columns = [
        restore_doc_id(F.col(name)).alias(name) for name in ("doc_id", "component_id")
    ]
    return _compute_components(docs, settings).select(
        id_columns[0], "n_shingles", id_columns[1], "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns.

    Rows with the same id and text are deduplicated. Texts without words have no links, so they are retained.
    """
    duplicate_keys = (
        _compute_components(docs, settings)
        .where("doc_id != component_id")
        .select(*ROW_KEY)
    )
    keyed_docs = docs.select(*row_key(docs), F.struct(*passthrough_columns(docs))).toDF(
        *ROW_KEY, "row"
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("text_hash"))
    deduplicated = keyed_docs.withColumn("turn", row_number).where("turn = 1")
    return deduplicated.join(duplicate_keys, list(ROW_KEY), "left_anti").select("row.*")
