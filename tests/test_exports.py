import io
import json
import time
from urllib.error import HTTPError

import pytest
from pyspark.sql import Row
from pyspark.sql.types import StructType

from landfall.sinks.batches import Batch
from landfall.sinks.documents import (
    HttpBulkClient,
    BulkFileSink,
    SearchServerSink,
    build_bulk_requests,
)
from landfall.sinks.lines import read_lines
from landfall.sinks.row_writers import SliceFileWriter, write_slice
from landfall.sinks.tables import Table, create_table
from landfall.sources.tables import stream_parquet
from landfall.streaming.control import CATCH_UP
from landfall.streaming.exports import (
    copy_appends,
    export_documents,
    upsert_documents,
    write_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import CRASH_MESSAGE, crash_at_move
from tests.support.rows import at, make_df, utc

EVENT_SCHEMA = "event_id bigint, ingested_at timestamp, note string"


@pytest.fixture
def source(spark, work):
    return create_table(spark, work.table("source"), StructType.fromDDL(EVENT_SCHEMA))


def append(source, *rows, batch=None):
    source.append_once(
        make_df(source.spark, EVENT_SCHEMA, rows), batch or Batch.unique()
    )


def test_export_catches_up_after_loader_crash_and_retry(spark, work, source):
    def run_export():
        options = {"columns": ["event_id", "note"], "interval": CATCH_UP}
        query = export_documents(
            spark, source.name, work.path("out"), work.checkpoint(), **options
        )
        query.awaitTermination()
        return sorted(
            line for (line,) in collect_rows(read_lines(spark, work.path("out")))
        )

    rows = [(1, at(0), None), (2, at(0), "a\nb")]
    move_counter = iter(range(9))
    with crash_at_move(lambda *_: next(move_counter) == 2):
        append(source, *rows, batch=Batch("loader", 0))
    assert len(run_export()) == 1
    append(source, *rows, batch=Batch("loader", 0))
    assert run_export() == [
        '{"event_id":1,"note":null}',
        r'{"event_id":2,"note":"a\nb"}',
    ]


def test_copy_appends_starts_at_timestamp_and_resumes_from_checkpoint(
    spark, work, source
):
    def run_copy():
        options = {"since": utc(5), "interval": CATCH_UP}
        table = work.table("copy")
        query = copy_appends(
            spark, source.name, ["event_id"], table, work.checkpoint(), **options
        )
        query.awaitTermination()
        return spark.table(table)

    append(source, (1, at(4), None), (2, at(5), None))
    assert_same_rows(run_copy(), [(2,)])
    append(source, (2, at(5), None), (3, at(6), None))
    assert_same_rows(run_copy(), [(2,), (2,), (3,)])


def test_conflicting_writers_are_rejected(spark, work, source):
    def run_copy(table, job_name):
        copy_appends(
            spark,
            source.name,
            ["event_id"],
            table,
            work.checkpoint(job_name),
            interval=CATCH_UP,
        ).awaitTermination()

    append(source, (1, at(0), None))
    run_copy(work.table("copy"), "first")
    for table in (work.table("copy"), source.name):
        with pytest.raises(ValueError, match="needs an empty target"):
            run_copy(table, "second")
    with pytest.raises(ValueError, match="belongs to one stream"):
        append(Table(spark, work.table("copy")), (2, at(0), None))


def test_upsert_ignores_late_arriving_stale_row(spark, work, source, tmp_path):
    def run_upsert():
        options = {"columns": ["note"], "request_size": 2, "interval": CATCH_UP}
        sink = BulkFileSink(str(tmp_path))
        indexed_table = work.table("indexed")
        upsert_documents(
            spark,
            source.name,
            ["event_id"],
            sink,
            indexed_table,
            work.checkpoint(),
            **options,
        ).awaitTermination()

    append(source, *[(n, at(5), "first") for n in range(5)])
    run_upsert()
    append(source, (0, at(4), "older"), (1, at(6), None), (2, at(5), "greater"))
    run_upsert()

    files = sorted(tmp_path.glob("*/*.txt"))
    requests = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    index = {document["id"]: document for request in requests for document in request}
    notes = {document["event_id"]: document["note"] for document in index.values()}
    assert notes == {0: "first", 1: None, 2: "greater", 3: "first", 4: "first"}
    assert (len(index), max(map(len, requests)), sum(map(len, requests))) == (5, 2, 8)


def test_rejected_documents_are_retried_up_to_max_attempts(spark, tmp_path):
    class SingleDocumentClient:
        def send(self, documents):
            (tmp_path / documents[0]).touch()
            return documents[1:]

        def commit(self):
            (tmp_path / "committed").touch()

    requests_df = build_bulk_requests(
        spark.range(0, 7, 1, 1).selectExpr("string(id) AS document"), size=3
    )
    with pytest.raises(Exception, match="1 documents refused 2 times"):
        SearchServerSink(
            SingleDocumentClient(), attempts=2, first_pause_seconds=0
        ).deliver(requests_df, Batch("s", 0))
    assert not (tmp_path / "committed").exists()
    SearchServerSink(SingleDocumentClient(), attempts=3, first_pause_seconds=0).deliver(
        requests_df, Batch("s", 0)
    )
    assert {file.name for file in tmp_path.iterdir()} == {*"0123456", "committed"}


def test_http_client_distinguishes_retryable_errors_from_bad_requests():
    statuses, sent_requests = [200, 503, 400, 200], []

    def opener(request, timeout):
        sent_requests.append((request.full_url, request.data))
        if (status := statuses.pop(0)) != 200:
            raise HTTPError(
                request.full_url, status, "made up for the test", {}, io.BytesIO()
            )
        return io.BytesIO()

    client = HttpBulkClient("https://search.example/events", opener=opener)
    assert client.send(["{}", "{}"]) == []
    assert client.send(["{}"]) == ["{}"]
    with pytest.raises(HTTPError):
        client.send(["{}"])
    assert sent_requests[0] == ("https://search.example/events/update", b"[{},{}]")
    client.commit()
    assert json.loads(sent_requests[-1][1]) == {"commit": {}}


class RecordingWriter:
    def __init__(self, should_process=True):
        self.wanted, self.calls = should_process, []

    def open(self, slice_no, epoch_no):
        self.calls.append((slice_no, epoch_no))
        return self.wanted

    def process(self, row):
        self.calls.append(1 // row)

    def close(self, error):
        self.calls.append(error and type(error))


def test_write_slice_follows_open_process_close_lifecycle():
    for should_process, expected_calls in (
        (True, [(3, 7), 1, 1, None]),
        (False, [(3, 7), None]),
    ):
        writer = RecordingWriter(should_process)
        write_slice(writer, [1, 1], 2, slice_no=3, epoch_no=7)
        assert writer.calls == expected_calls


@pytest.mark.parametrize("rows, error", [([1, 0], ZeroDivisionError), ([1], EOFError)])
def test_failed_or_incomplete_slice_closes_writer_with_error(rows, error):
    writer = RecordingWriter()
    with pytest.raises(error):
        write_slice(writer, rows, 2, slice_no=0, epoch_no=0)
    assert writer.calls == [(0, 0), 1, error]


def test_slice_file_write_is_atomic_and_idempotent(spark, tmp_path):
    writer = SliceFileWriter(spark, str(tmp_path))
    assert writer.folder == f"file:{tmp_path}"

    def write_documents(*documents):
        rows = [Row(document=document) for document in documents]
        write_slice(writer, rows, 2, slice_no=3, epoch_no=7)

    with pytest.raises(EOFError):
        write_documents("half")
    write_documents("a", "b")
    write_documents("again", "again")
    assert_same_rows(writer.published(spark), [("a", 7, 3), ("b", 7, 3)])


def test_exports_documents_to_row_writer(spark, work, source):
    writer = SliceFileWriter(spark, work.path("slices"))
    for n in range(2):
        append(source, (n, at(0), None))
        export_documents(
            spark,
            source.name,
            writer,
            work.checkpoint(),
            columns=["event_id"],
            interval=CATCH_UP,
        ).awaitTermination()
    published_df = writer.published(spark).drop("slice_no")
    assert_same_rows(published_df, [('{"event_id":0}', 0), ('{"event_id":1}', 1)])


def test_restarts_with_different_parallelism_write_rows_exactly_once(spark, work):
    class FailingSliceWriter(SliceFileWriter):
        def open(self, slice_no, epoch_no):
            self.doomed = slice_no >= self.first_doomed
            return super().open(slice_no, epoch_no)

        def process(self, row):
            super().process(row)
            if self.doomed:
                # Delay the failure so the other slices have time to be published.
                time.sleep(2)
                raise OSError(CRASH_MESSAGE)

    documents = [(str(n % 3000),) for n in range(8000)]
    make_df(spark, "document string", documents).write.parquet(work.path("source"))
    writer = FailingSliceWriter(spark, work.path("slices"))

    def run(num_partitions: int, first_doomed: int) -> None:
        writer.first_doomed = first_doomed
        stream_df = stream_parquet(spark, work.path("source")).repartition(
            num_partitions
        )
        write_rows(
            stream_df, writer, work.checkpoint(), CATCH_UP, num_partitions
        ).awaitTermination()

    for num_partitions, first_doomed in ((4, 2), (2, 3)):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            run(num_partitions, first_doomed)
    assert 0 < writer.published(spark).count() < len(documents)
    run(7, first_doomed=7)
    assert_same_rows(writer.published(spark).select("document"), documents)
