"""Streaming deduplication state, stored in the lake and partitioned by UTC event date."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.catalog import Dataset
from hazecast.functions.times import DAY, utc_date
from hazecast.schemas import BIGINT, INT, record
from hazecast.sources.lake import Lake
from hazecast.sources.merged import MergedTable


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores each reading once, with the `batch_id` it first appeared in. Dates are days since the Unix epoch."""

    name: str
    reading: StructType
    id_columns: tuple[str, ...]
    time_column: str

    def record(self, lake: Lake, batch_df: DataFrame, batch_id: int) -> set[int]:
        """Insert the batch's new readings and return the epoch days it covers. Idempotent on replay."""
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast(BIGINT),
            "reading_day": F.unix_date(utc_date(self.time_column)),
        }
        return set(
            map(
                int,
                self._table(lake).append_new(
                    batch_df.withColumns(metadata_columns), *self.id_columns
                ),
            )
        )

    def unseen(self, lake: Lake, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the batch's new readings. Replaying the batch returns the same rows."""
        return self.read(lake, self.record(lake, batch_df, batch_id)).where(
            F.col("batch_id") == batch_id
        )

    def read(self, lake: Lake, epoch_days: Iterable[int]) -> DataFrame:
        return self._table(lake).read(map(str, epoch_days))

    def _table(self, lake: Lake) -> MergedTable:
        dataset = Dataset(
            "state",
            "streams",
            self.name,
            record(self.reading, batch_id=BIGINT, reading_day=INT),
        )
        return MergedTable.of(lake, dataset, "reading_day")


def days_within(epoch_days: Iterable[int], tolerance: timedelta) -> set[int]:
    """Expand `epoch_days` in both directions by `tolerance`, rounded up to whole days."""
    max_offset = math.ceil(tolerance / DAY)
    return {
        day + offset
        for day in epoch_days
        for offset in range(-max_offset, max_offset + 1)
    }
