"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

A document is split only if it exceeds the sequence length. Spark builds a small histogram of chunk lengths, the planner
decides how many sequences use each combination of lengths, and each chunk is assigned to a sequence by its rank within
its length class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm import arrays
from hazecast.llm.batches import rebatch_by_text_bytes, sanitize_text
from hazecast.llm.cutting_stock import plan_bins
from hazecast.llm.tables import materialize, passthrough_columns, repartition_if_small
from hazecast.llm.tokens import TokenizerFile
from hazecast.operators.ranking import add_row_number

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


@dataclass(frozen=True)
class PackingSettings:
    """Packing configuration. Each sequence holds `capacity` tokens, and `end_id` is appended to every document.

    For planning, lengths are rounded up into at most `length_classes` classes. More classes waste fewer tokens but
    take longer to plan.
    """

    capacity: int = 2048
    end_id: int = 1
    length_classes: int = 256

    def __post_init__(self):
        if self.capacity < 1 or self.length_classes < 1:
            raise ValueError(
                "The capacity and the number of length classes must be positive."
            )


def _chunk_batches(
    tokenizer: TokenizerFile,
    settings: PackingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in rebatch_by_text_bytes(batches):
        encode = encode or tokenizer.encoder()
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], settings.end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        doc_tokens = np.diff(offsets)
        doc_chunk_offsets = arrays.lengths_to_offsets(
            -(-doc_tokens // settings.capacity)
        )
        doc_indices = arrays.offsets_to_parent_indices(doc_chunk_offsets)
        starts = (
            np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
        ) * settings.capacity
        chunk_token_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(chunk_token_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": arrays.to_binary_array(ids, chunk_token_offsets),
            }
        )


def chunk_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each document, append the end token, and split the result into full-length chunks and a remainder.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` (the document's token
    count) and `ids` (token IDs encoded as little-endian uint32).
    """
    texts_df = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    return texts_df.mapInArrow(
        partial(_chunk_batches, tokenizer, settings), _PIECES_SCHEMA
    )


def _plan_slots(histogram: pa.Table, num_classes: int) -> pa.Table:
    """Return one row per packing pattern and chunk size, with its rank range and number of chunks per sequence."""
    sizes, demand = (
        histogram.sort_by("size")[name].to_numpy() for name in ("size", "count")
    )
    slots = []
    ranks = np.ones(len(sizes), np.int64)
    next_sequence_id = 0
    for pattern, repeats in plan_bins(sizes, demand, num_classes):
        for i in np.flatnonzero(pattern):
            slots.append(
                (
                    sizes[i],
                    ranks[i],
                    ranks[i] + pattern[i] * repeats,
                    pattern[i],
                    next_sequence_id,
                )
            )
        ranks += pattern * repeats
        next_sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` within that sequence. Both are zero-based and leave no gaps.

    Ranking uses only `doc_id`, `start` and `length`, with range partitioning so that a dominant chunk length does not
    become a hot key. The other columns are materialized once and shuffled once, to join them to their assignments.
    """
    num_classes = min(settings.length_classes, settings.capacity)
    chunk = F.struct(*passthrough_columns(chunks_df, "sequence_id", "offset")).alias(
        "piece"
    )
    materialized_df = materialize(
        chunks_df.select(chunk, F.monotonically_increasing_id().alias("piece_id"))
    )
    size = F.ceil(F.col("piece.length") * num_classes / settings.capacity).alias("size")
    sizes_df = materialized_df.select(
        "piece_id", "piece.doc_id", "piece.start", "piece.length", size
    )

    # Safe to collect at any corpus size: the histogram has one row per class, and the plan a few patterns per class.
    slots_df = chunks_df.sparkSession.createDataFrame(
        _plan_slots(sizes_df.groupBy("size").count().toArrow(), num_classes)
    )
    ranked_df = add_row_number(
        sizes_df, ["size"], ["doc_id", "start", "piece_id"], "rank"
    ).join(F.broadcast(slots_df), "size")
    ranked_df = ranked_df.where("rank >= first_rank AND rank < end_rank")
    assigned_df = ranked_df.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assigned_df = assigned_df.select(
        "piece_id",
        "sequence_id",
        (F.sum("length").over(window) - F.col("length")).alias("offset"),
    )
    return materialized_df.join(assigned_df, "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return the chunks from `chunk_documents` with their sequence assignments. Every token is in exactly one chunk.

    Null or empty text yields one chunk containing only the end token, and long text is never truncated. Duplicate rows
    are packed once per occurrence, and document IDs may be null. Within a length class, chunks are ranked by `doc_id`
    and `start`. Other columns are ignored, and empty input returns no rows.
    """
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer, settings), settings
    )


def assemble_sequences(
    assigned_df: DataFrame,
    settings: PackingSettings = PackingSettings(),
    pad_id: int = 0,
) -> DataFrame:
    """Concatenate assigned chunks into rows of `sequence_id`, `input_ids`, and per-chunk `doc_ids` and `lengths`.

    A sequence is padded to the capacity unless its length is a power of two.
    """

    def concat_and_pad(chunks: pa.Array) -> pa.Array:
        data, byte_offsets = arrays.flatten_bytes(chunks.flatten())
        lengths = (
            np.diff(
                byte_offsets[
                    arrays.lengths_to_offsets(chunks.value_lengths().to_numpy())
                ]
            )
            // ID_BYTES
        )
        offsets = arrays.lengths_to_offsets(
            np.where(lengths & lengths - 1, settings.capacity, lengths)
        )
        padded = np.full(offsets[-1], pad_id, np.int32)
        padded[arrays.concat_ranges(offsets[:-1], lengths)] = data.view("<i4")
        return arrays.to_list_array(padded, offsets)

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.arrow_udf(concat_and_pad, "array<int>")("pieces.ids").alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
