"""Parquet tables that merge incoming batches by updating only the affected partitions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast import files
from hazecast.catalog import Dataset
from hazecast.operators.versions import deduplicate_by_id
from hazecast.sources.lake import Lake, empty_dataframe, partition_writer
from hazecast.workspace import cached, scratch_folder


@dataclass(frozen=True)
class MergedTable:
    """A single-writer table, partitioned by a date or a bucket number."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    @classmethod
    def of(cls, lake: Lake, dataset: Dataset, partition_column: str) -> "MergedTable":
        return cls(lake.spark, lake.path(dataset), dataset.schema, partition_column)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df` as strings."""
        return [
            row[0]
            for row in df.select(F.col(self.partition).cast("string"))
            .distinct()
            .collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Return an empty DataFrame if the table was never written."""
        folders = self._folders(partitions)
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def append_new(self, batch_df: DataFrame, *id_columns: str) -> list[str]:
        """Deduplicate `batch_df`, append the rows with new IDs, and return all partition values in the batch.

        Rows with the same ID must be exact duplicates. They then share a partition, so only IDs in the affected
        partitions need to be read. Replaying a batch is idempotent, even after a partial write.
        """
        keys = list(id_columns)
        with cached(
            deduplicate_by_id(batch_df.select(*self.schema.names), *keys)
        ) as df:
            partition_values = F.collect_set(F.col(self.partition).cast("string"))
            affected_partitions, min_id, max_id = df.agg(
                partition_values, F.min(keys[-1]), F.max(keys[-1])
            ).first()
            # IDs are mostly increasing, so the range filter skips the files of most earlier batches. Semi-joining to
            # the batch's IDs lets Spark avoid shuffling the remaining rows when the batch is small.
            existing_df = self.read(affected_partitions).where(
                F.col(keys[-1]).between(min_id, max_id)
            )
            existing_ids = existing_df.select(*keys).join(df, keys, "left_semi")
            self._arrange(df.join(existing_ids, keys, "left_anti")).write.parquet(
                self.path, "append", self.partition
            )
        return affected_partitions

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`."""
        partition_writer(self._arrange(df), self.partition).parquet(self.path)

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with `merge_fn` applied to the union of their rows and `batch_df`.

        Overwriting multiple partitions is not atomic, so the result is first staged under the table path and
        marked as pending. The next merge completes any interrupted overwrite. Replaying a batch is safe
        as long as `merge_fn` is idempotent, returning the same rows when the batch is applied again.
        """
        self._publish_pending()
        with cached(batch_df.select(*self.schema.names)) as df:
            affected_partitions = self.partitions_of(df)
            if self._folders(affected_partitions):
                with scratch_folder(
                    self.spark, f"{self.path}/_staging"
                ) as staging_path:
                    merge_fn(
                        self.read(affected_partitions).unionByName(df)
                    ).write.parquet(staging_path)
                    files.write_text(self.spark, self._pending_note, staging_path)
                    self._publish_pending()
            elif affected_partitions:
                self.overwrite(merge_fn(df))

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending"

    def _publish_pending(self) -> None:
        if staging_path := files.read_text(self.spark, self._pending_note):
            self.overwrite(self.spark.read.schema(self.schema).parquet(staging_path))
            files.write_text(self.spark, self._pending_note, "")

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).hint("rebalance", self.partition)

    def _folders(self, partitions: Iterable[str] | None) -> list[str]:
        prefix = f"{self.partition}="
        folder_names = {
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(prefix)
        }
        if partitions is not None:
            folder_names &= {prefix + value for value in partitions}
        return [f"{self.path}/{name}" for name in sorted(folder_names)]
