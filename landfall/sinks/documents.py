"""JSON documents, bulk requests and sinks for search indexing."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.operators.rows import as_json
from landfall.sinks.batches import Batch
from landfall.sinks.lines import publish_lines, read_lines

# Web analytics columns included in each search document.
INDEX_COLUMNS = (
    "session_entry_title",
    "session_second_title",
    "is_bounce",
    "is_exit",
    "is_entry",
    "event_type__label",
    "event_url",
)
REQUEST_SIZE = 500
# HTTP status codes that indicate a transient server or proxy error.
RETRYABLE_STATUS_CODES = (408, 429, 502, 503, 504)


def with_document_id(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Prepend a deterministic ``id`` column computed by hashing ``id_columns``."""
    key_json = as_json(F.struct(*map(quoted, id_columns)))
    return df.select(F.sha2(key_json, 256).alias("id"), "*")


def build_bulk_requests(documents: DataFrame, size: int = REQUEST_SIZE) -> DataFrame:
    """Chunk ``document`` values into ``documents`` arrays of up to ``size``, without a shuffle."""

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, batch.num_rows, size), batch.num_rows]
            yield pa.record_batch(
                {"documents": pa.ListArray.from_arrays(offsets, batch[0])}
            )

    return documents.select("document").mapInArrow(
        chunk_documents, "documents array<string>"
    )


@dataclass(frozen=True)
class BulkFileSink:
    """Writes bulk requests to a folder of text files, one JSON array per line."""

    path: str

    def deliver(self, requests: DataFrame, batch: Batch) -> None:
        lines = requests.select(
            F.concat(F.lit("["), F.array_join("documents", ","), F.lit("]"))
        )
        publish_lines(lines, self.path, batch)

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read every delivered ``document`` along with its ``batch`` key."""
        lines = read_lines(spark, self.path)
        batch_key = F.element_at(F.split("_metadata.file_path", "/"), -2)
        documents = F.explode(F.from_json("document", "array<string>"))
        return lines.select(batch_key.alias("batch"), documents.alias("document"))


class BulkClient(Protocol):
    """A search server client. It is serialized and copied to every task."""

    def send(self, documents: list[str]) -> list[str]:
        """Index documents and return those that should be retried."""

    def commit(self) -> None:
        """Make everything sent so far searchable."""


@dataclass(frozen=True)
class SearchServerSink:
    """Sends bulk requests from the executors, retrying rejected documents.

    Retries use exponential backoff. Once the attempts are exhausted, the batch fails and is
    replayed on restart. Documents with an id are then overwritten rather than duplicated.
    """

    client: BulkClient
    attempts: int = 8
    first_pause_seconds: float = 0.5

    def deliver(self, requests: DataFrame, batch: Batch) -> None:
        requests.foreachPartition(self._send_all)
        self.client.commit()

    def _send_all(self, requests: Iterable[Row]) -> None:
        for request in requests:
            rejected = self.client.send(request.documents)
            for attempt in range(1, self.attempts):
                if rejected:
                    time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
                    rejected = self.client.send(rejected)
            if rejected:
                raise ConnectionError(
                    f"{len(rejected)} documents refused {self.attempts} times"
                )


@dataclass(frozen=True)
class HttpBulkClient:
    """A client for servers that accept a JSON array of documents at ``<url>/update``."""

    url: str
    timeout_seconds: float = 60
    opener: Callable = urlopen

    def send(self, documents: list[str]) -> list[str]:
        try:
            self._post(f"[{','.join(documents)}]")
        except OSError as error:
            if (
                isinstance(error, HTTPError)
                and error.code not in RETRYABLE_STATUS_CODES
            ):
                raise
            return documents
        return []

    def commit(self) -> None:
        self._post('{"commit":{}}')

    def _post(self, body: str) -> None:
        headers = {"Content-Type": "application/json"}
        request = Request(f"{self.url.rstrip('/')}/update", body.encode(), headers)
        with self.opener(request, timeout=self.timeout_seconds) as response:
            response.read()
