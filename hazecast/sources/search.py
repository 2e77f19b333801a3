"""Sinks for search documents: bulk-load files, or a live cluster that accepts the same bulk format.

Both take *documents*: rows of `ds`, `doc_id` and the JSON string `document`. Documents are keyed by ID,
so loading one is an upsert.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast import files, schemas
from hazecast.operators.serving import index_mapping
from hazecast.sources.http import TRANSIENT_STATUSES, HttpClient
from hazecast.sources.lake import DailyTable
from hazecast.workspace import materialize

DEFAULT_INDEX = "air_quality_prediction"

_EXPORTED_SCHEMA = schemas.record(schemas.RUN_DATE, doc_id=schemas.STRING)
_REJECTED_SCHEMA = schemas.record(
    _EXPORTED_SCHEMA, action=schemas.STRING, status=schemas.INT
)


class SearchError(RuntimeError):
    """The search cluster was unreachable or rejected a request."""


class SearchTarget(Protocol):
    def ensure_mapping(self) -> None:
        """Create the index mapping if it does not exist."""

    def load(self, documents: DataFrame, days: Sequence[date]) -> int:
        """Write the documents for `days` and return the number written."""


def _bulk_action(action: str, index: str) -> Column:
    return F.to_json(
        F.struct(
            F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias(
                action
            )
        )
    )


def bulk_entry(index: str) -> Column:
    """Build a two-line bulk entry: the index action with the document ID, followed by the document source."""
    return F.concat_ws("\n", _bulk_action("index", index), "document")


@dataclass(frozen=True)
class BulkFiles:
    """Bulk-load files under `<folder>/<index>/ds=<date>/`, with the mapping in `<folder>/<index>/mapping.json`."""

    spark: SparkSession
    folder: str
    index: str = DEFAULT_INDEX

    @property
    def _table(self) -> DailyTable:
        schema = schemas.record(schemas.RUN_DATE, entry=schemas.STRING)
        return DailyTable(self.spark, f"{self.folder}/{self.index}", schema, "text")

    def ensure_mapping(self) -> None:
        path = f"{self._table.path}/mapping.json"
        if not files.has_content(self.spark, path):
            files.write_text(self.spark, path, json.dumps(index_mapping(), indent=2))

    def load(self, documents: DataFrame, days: Sequence[date]) -> int:
        return self._table.replace(
            documents.withColumn("entry", bulk_entry(self.index)), days
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the stored documents for `days` (default: all)."""
        # Using the action prefix as the line separator keeps an entry's two lines together across file splits.
        entries = self._table.scan(
            self._table.days() if days is None else days,
            lineSep='\n{"index":{"_index":',
        )
        lines = F.split("entry", "\n")
        id_json = F.concat(
            F.lit("{"), F.regexp_extract(lines[0], r'(?s)("_id":.*)\}', 1)
        )
        return entries.select(
            "ds",
            F.get_json_object(id_json, "$._id").alias("doc_id"),
            lines[1].alias("document"),
        )


@dataclass(frozen=True)
class SearchCluster:
    """A live search cluster. Each task sends its documents in bulk requests of about `batch_characters`.

    Daily tables under `<folder>/<index>/` track the IDs that may be indexed and the latest rejected entries.
    """

    spark: SparkSession
    url: str
    folder: str
    index: str = DEFAULT_INDEX
    client: HttpClient = HttpClient(timeout_seconds=30.0, retries=10)
    batch_characters: int = 5_000_000

    def ensure_mapping(self) -> None:
        index_url = f"{self.url}/{self.index}"
        response = self.client.send("HEAD", index_url)
        if response.status == 404:
            response = self.client.send("PUT", index_url, json.dumps(index_mapping()))
        if response.status != 200 and "resource_already_exists" not in (
            response.body or ""
        ):
            raise SearchError(f"Cannot prepare index {self.index}: {response}")

    @property
    def refusals(self) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.folder}/{self.index}/refused", _REJECTED_SCHEMA
        )

    def load(self, documents: DataFrame, days: Sequence[date]) -> int:
        """Sync the index for `days`: upsert `documents` and delete stale documents from earlier loads.

        If any entries are rejected, the rest are still applied; the rejections are then saved and the load fails.
        """
        exported_table = DailyTable(
            self.spark, f"{self.folder}/{self.index}/exported", _EXPORTED_SCHEMA
        )
        documents = materialize(documents.where(F.col("ds").isin(list(days))))
        current_ids = documents.select(*_EXPORTED_SCHEMA.names)
        exported_ids = exported_table.read(days)
        stale = exported_ids.join(current_ids, "doc_id", "left_anti")
        # Record IDs before sending, so that a later load can delete documents left behind by an interrupted one.
        exported_table.append(
            current_ids.join(exported_ids, _EXPORTED_SCHEMA.names, "left_anti")
        )

        entries = documents.select(
            *_EXPORTED_SCHEMA.names, F.lit("index"), bulk_entry(self.index)
        )
        entries = entries.union(
            stale.select(
                *_EXPORTED_SCHEMA.names,
                F.lit("delete"),
                _bulk_action("delete", self.index),
            )
        )
        send = partial(
            _send_partition, self.client, f"{self.url}/_bulk", self.batch_characters
        )
        rejected = entries.toDF(*_EXPORTED_SCHEMA.names, "action", "entry").mapInPandas(
            send, _REJECTED_SCHEMA
        )
        if count := self.refusals.replace(materialize(rejected), days):
            raise SearchError(
                f"Index {self.index} refused {count} entries. They are listed in {self.refusals.path}."
            )
        return exported_table.replace(current_ids, days)


def _send_partition(
    client: HttpClient, url: str, batch_characters: int, pdfs: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Send entries in batches and yield the rejected ones. A 404 on a delete is treated as success."""
    for pdf in pdfs:
        for _, batch in pdf.groupby(
            pdf["entry"].str.len().cumsum() // batch_characters
        ):
            results = batch.drop(columns="entry").assign(
                status=_send_batch(client, url, batch["entry"].tolist())
            )
            already_deleted = (results["action"] == "delete") & (
                results["status"] == 404
            )
            yield results[(results["status"] >= 300) & ~already_deleted]


def _send_batch(client: HttpClient, url: str, entries: list[str]) -> list[int]:
    """Send a bulk request and return each entry's final status. Only entries with transient failures are retried."""
    statuses: list[int | None] = [None] * len(entries)
    for _ in client.attempts():
        pending_indices = [
            i for i, status in enumerate(statuses) if status in TRANSIENT_STATUSES
        ]
        body = "".join(f"{entries[i]}\n" for i in pending_indices)
        response = client.send_once("POST", url, body, "application/x-ndjson")
        if response.status == 200:
            for i, item in zip(
                pending_indices, json.loads(response.body)["items"], strict=True
            ):
                (result,) = item.values()
                statuses[i] = result["status"]
            if TRANSIENT_STATUSES.isdisjoint(statuses):
                return statuses
        elif response.status not in TRANSIENT_STATUSES:
            break
    raise SearchError(
        f"Cannot load a batch of documents; the last request had status {response.status}."
    )
