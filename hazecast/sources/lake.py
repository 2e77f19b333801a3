"""Date-partitioned data lake tables on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast import files
from hazecast.catalog import Dataset
from hazecast.schemas import STRING, TIMESTAMP, record
from hazecast.session import run_concurrently
from hazecast.workspace import new_scratch_path, scratch_folder

# Glob patterns for each format's data files. Markers, temporary files and other non-data files are ignored.
FILE_PATTERNS = {"parquet": "*.parquet", "text": "*.{txt,jsonl}"}

# Object stores implement a folder rename as a copy, so their committers can't do dynamic partition overwrite.
OBJECT_STORES_SETTING = "spark.hazecast.lake.objectStores"
DEFAULT_OBJECT_STORES = "s3a,s3,gs,oss,wasb,wasbs"

_DAY_FOLDER = re.compile(r"(?:ds=)?(\d{4}-\d\d-\d\d)", re.ASCII)


def run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct `ds` values in ascending order. There is at most one per calendar day."""
    return sorted(row.ds for row in df.select("ds").distinct().collect())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )


def partition_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions in `df`, and only after all tasks have succeeded."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
    )


def _supports_rename(spark: SparkSession, path: str) -> bool:
    object_store_schemes = spark.conf.get(
        OBJECT_STORES_SETTING, DEFAULT_OBJECT_STORES
    ).split(",")
    return (
        files.resolve_hadoop_path(spark, path)[0].getUri().getScheme()
        not in object_store_schemes
    )


def _parse_partition_date(folder_name: str) -> date | None:
    match = _DAY_FOLDER.fullmatch(folder_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


@dataclass(frozen=True)
class DailyTable:
    """Daily snapshots. Partitions are written as `ds=yyyy-MM-dd`; bare `yyyy-MM-dd` folders are also read."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def days(self) -> list[date]:
        """Return the dates of the existing partitions in ascending order."""
        return sorted(
            {
                _parse_partition_date(name)
                for name in files.list_names(self.spark, self.path)
            }
            - {None}
        )

    def folders(self, days: Iterable[date]) -> list[str]:
        """Return the names of the partition folders that exist for `days`."""
        requested = set(days)
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _parse_partition_date(name) in requested
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all) without scanning any others. Missing ones are skipped."""
        return self.scan(self.days() if days is None else days).select(
            *self.schema.names
        )

    def history(self, start_date: date, end_date: date) -> DataFrame:
        """Read the snapshots from `start_date` to `end_date`, inclusive, as one DataFrame."""
        return self.read(day for day in self.days() if start_date <= day <= end_date)

    def scan(self, days: Iterable[date], **options: str) -> DataFrame:
        """Like `read`, but accept reader options and add `source_file` and its modification time, `stored_at`."""
        data_schema = StructType(
            [column for column in self.schema if column.name != "ds"]
        )
        options = {"pathGlobFilter": FILE_PATTERNS[self.file_format], **options}

        def load_folders(folder_names: list[str], **extra_options: str) -> DataFrame:
            paths = [f"{self.path}/{name}" for name in folder_names]
            df = self.spark.read.load(
                paths, self.file_format, data_schema, **options, **extra_options
            )
            meta = F.col("_metadata")
            return df.withColumns(
                {
                    "source_file": meta["file_path"],
                    "stored_at": meta["file_modification_time"],
                }
            )

        folder_names = self.folders(days)
        dfs = []
        if hive_folders := [name for name in folder_names if name.startswith("ds=")]:
            dfs.append(load_folders(hive_folders, basePath=self.path))
        if bare_folders := [
            name for name in folder_names if not name.startswith("ds=")
        ]:
            dfs.append(
                load_folders(bare_folders).withColumn(
                    "ds", F.element_at(F.split("source_file", "/"), -2)
                )
            )
        # Spark infers no partition column for folders without data files. They have no rows, so skip them.
        dfs = [
            df.withColumn("ds", F.col("ds").cast("date"))
            for df in dfs
            if "ds" in df.columns
        ]
        if not dfs:
            return empty_dataframe(
                self.spark, record(self.schema, source_file=STRING, stored_at=TIMESTAMP)
            )
        return dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])

    def replace(self, df: DataFrame, days: Sequence[date] | None = None) -> int:
        """Overwrite the partitions for `days` with `df` and return the number of rows written.

        A requested partition with no rows in `df` is cleared, and partitions outside `days` are unchanged.
        If `days` is omitted, the partitions present in `df` are overwritten.
        """
        write_metrics = Observation()
        df = self._arrange(df, days).observe(
            write_metrics, F.count("*").alias("rows"), F.collect_set("ds").alias("days")
        )
        if _supports_rename(self.spark, self.path):
            partition_writer(df, "ds").save(self.path, self.file_format)
        else:
            self._write_day_by_day(df)
        written_days = set(write_metrics.get["days"])
        self._write_nothing(
            name for name in self.folders(written_days) if not name.startswith("ds=")
        )
        self.clear([day for day in days or () if day not in written_days])
        return write_metrics.get["rows"]

    def clear(self, days: Sequence[date]) -> None:
        """Publish an empty snapshot for each of `days`."""
        if days:
            self._write_nothing({*self.folders(days), *(f"ds={day}" for day in days)})

    def append(self, df: DataFrame) -> None:
        self._arrange(df, None).write.save(self.path, self.file_format, "append", "ds")

    def _write_day_by_day(self, df: DataFrame) -> None:
        """Stage all rows in scratch storage, then overwrite each partition folder directly."""
        with scratch_folder(self.spark) as staging_path:
            df.write.parquet(staging_path, partitionBy="ds")
            staging_table = DailyTable(self.spark, staging_path, df.schema)

            def write_partition(day: date) -> None:
                staging_table.read([day]).drop("ds").write.save(
                    f"{self.path}/ds={day}", self.file_format, "overwrite"
                )

            run_concurrently(self.spark, write_partition, staging_table.days())

    def _write_nothing(self, folder_names: Iterable[str]) -> None:
        def write_empty_partition(folder_name: str) -> None:
            empty_df = empty_dataframe(self.spark, self.schema).drop("ds")
            empty_df.write.save(
                f"{self.path}/{folder_name}", self.file_format, "overwrite"
            )

        run_concurrently(self.spark, write_empty_partition, folder_names)

    def _arrange(self, df: DataFrame, days: Sequence[date] | None) -> DataFrame:
        """Filter to `days` and rebalance multi-day writes to avoid small files. Large days still span many tasks."""
        df = df.select(*self.schema.names)
        if days is not None:
            df = df.where(F.col("ds").isin(list(days)))
        return df if days is not None and len(days) == 1 else df.hint("rebalance", "ds")


@dataclass(frozen=True)
class Lake:
    """The datasets under one root path, such as `s3a://bucket` or `hdfs:///lake`.

    For an existing lake with a different layout, `folders` maps a dataset's default folder to its override.
    """

    spark: SparkSession
    root: str
    folders: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in this run's scratch storage."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, dataset: Dataset) -> str:
        return f"{self.root}/{self.folders.get(dataset.folder, dataset.folder)}"

    def table(self, dataset: Dataset) -> DailyTable:
        return DailyTable(
            self.spark, self.path(dataset), dataset.schema, dataset.file_format
        )

    def has(self, dataset: Dataset) -> bool:
        """Return whether the dataset has any Hive-style partitions."""
        return any(
            "=" in name for name in files.list_names(self.spark, self.path(dataset))
        )

    def streamed(self, dataset: Dataset) -> DataFrame:
        """Read a dataset appended to by a streaming query. Return an empty DataFrame if it was never written."""
        if not self.has(dataset):
            return empty_dataframe(self.spark, dataset.schema)
        return (
            self.spark.read.schema(dataset.schema)
            .parquet(self.path(dataset))
            .select(*dataset.schema.names)
        )
