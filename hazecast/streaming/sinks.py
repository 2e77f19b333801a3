"""Start streaming queries that write to the lake and resume from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.catalog import Dataset
from hazecast.sources.lake import Lake, partition_writer


@dataclass(frozen=True)
class LakeSink:
    """Starts streaming queries that write to a lake, with checkpoints under its `_checkpoints/` directory.

    With a trigger `interval` such as "1 minute", queries run until stopped. Without one, they process
    all available data and terminate, and the next run resumes from the checkpoint.
    """

    lake: Lake
    interval: str | None = None

    def checkpoint(self, dataset: Dataset) -> str:
        return f"{self.lake.root}/_checkpoints/{dataset.folder}"

    def apply(
        self,
        stream: DataFrame,
        dataset: Dataset,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. `process_batch` must be idempotent, as the last batch may be replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint(dataset)).start()

    def append(
        self, df: DataFrame, dataset: Dataset, batch_id: int, *partition_columns: str
    ) -> None:
        """Write a batch to its own subdirectory in each partition, for `Lake.streamed`. A replay overwrites it."""
        df = df.select(*dataset.schema.names, F.lit(batch_id).alias("batch"))
        partition_writer(df, *partition_columns, "batch").parquet(
            self.lake.path(dataset)
        )


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while queries := [query for query in queries if not query.awaitTermination(1)]:
            pass
    finally:
        for query in queries:
            query.stop()
