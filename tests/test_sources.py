import io
import json

import pytest

from landfall.sources.landing import infer_schema_from_sample
from landfall.sources.registry import fetch_subject, read_subject
from landfall.sources.topics import LATEST, KafkaTopic, from_kafka
from tests.support.compare import collect_rows
from tests.support.rows import add_parquet_file, at, make_df, utc

# The addresses in this file are placeholders; no test connects to them.
TOPIC = KafkaTopic("hits", "broker.example:9092", partitions=3)


def test_kafka_reader_options():
    assert TOPIC.reader_options(LATEST, group="audit") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "hits",
        "failOnDataLoss": "true",
        "kafka.group.id": "audit",
        "startingOffsets": "latest",
    }
    offsets = json.loads(TOPIC.reader_options({1: 17})["startingOffsets"])
    assert offsets == {"hits": {"0": -1, "1": 17, "2": -1}}
    assert TOPIC.reader_options(utc(0))["startingTimestamp"] == "1709251200000"


def test_from_kafka_maps_columns_to_message_schema(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int"
    )
    messages_df = from_kafka(
        make_df(spark, schema, [(b"k", b"v", "hits", 2, 7, at(1), 0)])
    )
    rows = collect_rows(
        messages_df, "partition_no", "msg_offset", "msg_time", "msg_key", "msg_value"
    )
    assert rows == [(2, 7, at(1), b"k", b"v")]


def test_latest_schema_is_selected_by_version_number_not_schema_id(spark):
    schema = "subject string, version_no int, schema_id long, schema_text string"
    registry_df = make_df(
        spark, schema, [("a", 10, 1, "new"), ("a", 9, 7, "old"), ("b", 11, 7, "old")]
    )
    assert read_subject(registry_df, "a").version().schema_text == "new"
    with pytest.raises(LookupError):
        read_subject(registry_df, "A")
    with pytest.raises(LookupError):
        read_subject(registry_df, "a").version(1)


def test_fetches_subject_versions_from_schema_registry():
    base_url = "https://registry.example/subjects/a%2Fb/versions"
    responses = {base_url: [2, 1]}
    responses |= {
        f"{base_url}/{n}": {"version": n, "id": n + 40, "schema": '"int"'}
        for n in (1, 2)
    }

    def fake_urlopen(url, timeout):
        return io.StringIO(json.dumps(responses[url]))

    subject = fetch_subject("https://registry.example/", "a/b", fake_urlopen)
    assert [(v.version_no, v.schema_id) for v in subject.versions] == [(1, 41), (2, 42)]


def test_schema_inference_detects_format_from_case_insensitive_extension(
    spark, tmp_path
):
    (tmp_path / "sample.CSV").write_text('id,"a, b",ok\n1,"x\ny",true\n')
    add_parquet_file(tmp_path, "id int, day date", [], name="sample.Parquet")

    def infer_schema(name, **options):
        return infer_schema_from_sample(
            spark, str(tmp_path / name), **options
        ).simpleString()

    assert infer_schema("sample.CSV") == "struct<id:bigint,a, b:string,ok:boolean>"
    string_schema = infer_schema("sample.CSV", header=False, infer=False)
    assert string_schema == "struct<_c0:string,_c1:string,_c2:string>"
    assert infer_schema("sample.Parquet") == "struct<id:int,day:date>"
    with pytest.raises(ValueError, match="must end in"):
        infer_schema("sample.json")
