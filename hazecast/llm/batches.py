"""Rebatch a task's Arrow data so that memory use is bounded by byte size rather than row count."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName, as_column
from hazecast.llm.arrays import balanced_slices, find_run_offsets

BATCH_BYTES = 2**21
# Estimated per-row overhead on top of the text. This also caps the size of a batch of empty texts.
_ROW_OVERHEAD_BYTES = 256

TextFunction = Callable[[pa.Array], pa.Array]


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return balanced_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` in its `text` column. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def map_texts(
    text: ColumnOrName, func_factory: Callable[[], TextFunction], return_type: str
) -> Column:
    """Apply a function over Arrow string arrays to `sanitize_text(text)`, in batches bounded by byte size.

    Each task calls `func_factory` once to create the function, so it can hold a loaded model or a cache.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or func_factory()
            yield pa.concat_arrays(
                [func(texts[row_slice]) for row_slice in slice_by_text_bytes(texts)]
            )

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric `keys` so that no group spans batches. Yield each batch with its group offsets.

    Unlike a grouped map, this yields many small groups at once. The caller must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(*(rows[key].to_numpy() for key in keys))
        pending = [rows[offsets[-2] :]]
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
    for rows in pending:
        yield rows, np.array([0, len(rows)])
