"""Log-structured tables for streaming updates, where the write cost of a batch is proportional to its size.

A table consists of a few *segments*, each holding the merged changes of a range of consecutive batches.
Segments are merged on read. Size-tiered compaction periodically merges the newest segments, and includes
an older one only once their combined size reaches its size. The number of times a row is rewritten is
therefore logarithmic in the length of the history.

A segment is active from the time its commit marker is written until a compacted segment covers its batches.
Folders of inactive segments are reused. Nothing is renamed, so an interruption at any point is safe.
"""

import functools
import itertools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from hazecast import files
from hazecast.catalog import Dataset
from hazecast.sources.lake import Lake, empty_dataframe

_BATCH_MARKER_PATTERN = re.compile(r"_batches-(\d+)-(\d+)")


class _Segment(NamedTuple):
    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class ChangeLog:
    """A single-writer table. `fold` merges rows, and its result must not depend on how they were batched.

    Segments are partitioned by `partition`, if set. Compaction merges at least `merged_at_once` segments at a time.
    """

    lake: Lake
    dataset: Dataset
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    partition: str | None = None
    merged_at_once: int = 8

    def read(self) -> DataFrame:
        """Read the table as of the latest batch. Return an empty DataFrame if it was never written."""
        return self._folded(self._runs())

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes of a batch exactly once, even if the batch is replayed."""
        segments = self._runs()
        if segments and segments[-1].last > batch_id:
            raise RuntimeError(
                f"{self.dataset.folder} is past batch {batch_id}. It belongs to another checkpoint."
            )
        if not segments or segments[-1].last < batch_id:
            segments.append(
                self._write(self.fold(changes), batch_id, batch_id, segments)
            )
        if (
            len(segments) >= self.merged_at_once
            and len(tier := self._of_like_size(segments)) >= self.merged_at_once
        ):
            self._write(self._folded(tier), tier[0].first, batch_id, segments)

    def _of_like_size(self, segments: Sequence[_Segment]) -> Sequence[_Segment]:
        """Select the segments to compact, starting at the oldest that is no larger than all newer ones combined."""
        sizes = [
            files.total_bytes(self.lake.spark, segment.folder) for segment in segments
        ]
        return next(
            (
                segments[i:]
                for i, size in enumerate(sizes)
                if size <= sum(sizes[i + 1 :])
            ),
            (),
        )

    def _runs(self) -> list[_Segment]:
        """List the active segments, oldest first."""
        spark = self.lake.spark
        path = self.lake.path(self.dataset)
        committed = [
            _Segment(int(marker[1]), int(marker[2]), f"{path}/{folder}")
            for folder in files.list_names(spark, path)
            for marker in map(
                _BATCH_MARKER_PATTERN.fullmatch,
                files.list_names(spark, f"{path}/{folder}"),
            )
            if marker
        ]
        active = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _folded(self, segments: Sequence[_Segment]) -> DataFrame:
        spark = self.lake.spark
        schema = self.dataset.schema
        dfs = [spark.read.schema(schema).parquet(seg.folder) for seg in segments] or [
            empty_dataframe(spark, schema)
        ]
        merged_df = (
            dfs[0]
            if len(dfs) == 1
            else self.fold(functools.reduce(DataFrame.unionByName, dfs))
        )
        return merged_df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        first_batch_id: int,
        last_batch_id: int,
        segments: Sequence[_Segment],
    ) -> _Segment:
        folders = (f"{self.lake.path(self.dataset)}/run-{i}" for i in itertools.count())
        folder = next(
            folder
            for folder in folders
            if all(folder != segment.folder for segment in segments)
        )
        df = df.select(*self.dataset.schema.names)
        df = df.hint("rebalance", self.partition) if self.partition else df
        df.write.option("partitionOverwriteMode", "static").parquet(
            folder, "overwrite", self.partition
        )
        files.write_text(
            self.lake.spark, f"{folder}/_batches-{first_batch_id}-{last_batch_id}", ""
        )
        return _Segment(first_batch_id, last_batch_id, folder)
