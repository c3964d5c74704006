import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from landfall.functions.avro_types import parse_schema, to_spark_type
from landfall.functions.avro_values import decode_batch
from landfall.operators.decode import FAILFAST, decode_avro, decode_framed_avro
from tests.support import avro
from tests.support.compare import physical_plan, plain, collect_rows
from tests.support.rows import framed, make_messages_df, record_schema, make_subject

MONEY_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 9, "scale": 4}
COLOUR_TYPE = {"type": "enum", "name": "Colour", "symbols": ["red", "green"]}
PART_SCHEMA = record_schema(
    name="Part", label="string", sizes={"type": "array", "items": ["null", "int"]}
)
MIXED_SCHEMA = record_schema(
    id="long",
    ok="boolean",
    small="int",
    ratio="double",
    text="string",
    colour=COLOUR_TYPE,
    tag={"type": "fixed", "name": "Tag", "size": 2},
    fee=MONEY_TYPE,
    size=["int", "long"],
    detail=["null", "string", "long"],
    marks={"type": "map", "values": "float"},
    parts={"type": "array", "items": PART_SCHEMA},
)

ints = st.integers(-(2**31), 2**31 - 1)
longs = st.integers(-(2**63), 2**63 - 1)
texts = st.text(max_size=5)
parts = st.fixed_dictionaries(
    {"label": texts, "sizes": st.lists(st.none() | ints, max_size=3)}
)
mixed_values = st.fixed_dictionaries(
    {
        "id": longs,
        "ok": st.booleans(),
        "small": ints,
        "ratio": st.floats(),
        "text": texts | st.binary(max_size=5),
        "colour": st.sampled_from(COLOUR_TYPE["symbols"]),
        "tag": st.binary(min_size=2, max_size=2),
        "fee": st.binary(max_size=4),
        "size": st.tuples(st.just(0), ints) | st.tuples(st.just(1), longs),
        "detail": st.none()
        | st.tuples(st.just(1), texts)
        | st.tuples(st.just(2), longs),
        "marks": st.dictionaries(texts, st.floats(width=32), max_size=3),
        "parts": st.lists(parts, max_size=3),
    }
)


@st.composite
def maybe_damaged(draw):
    """Generate an encoded record that is intentionally corrupted half of the time."""
    raw = avro.encode(MIXED_SCHEMA, draw(mixed_values))
    if draw(st.booleans()):
        return raw
    start = draw(st.integers(0, len(raw)))
    stop = start + draw(st.sampled_from([0, 1, 99]))
    return raw[:start] + draw(st.binary(max_size=2)) + raw[stop:]


def decode(values, writer_schema, reader_schema=None):
    schemas = [
        parse_schema(json.dumps(schema))
        for schema in (writer_schema, reader_schema or writer_schema)
    ]
    schema_ids = pa.array([1] * len(values), pa.int64())
    decoded = decode_batch(
        pa.array(values, pa.binary()), schema_ids, {1: schemas[0]}, schemas[1]
    )
    decoded.validate(full=True)
    return [plain(row) for row in decoded.to_pylist()]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.none() | maybe_damaged(), max_size=6))
def test_decode_batch_matches_reference_decoder(values):
    records = [
        None if value is None else avro.decode(MIXED_SCHEMA, value) for value in values
    ]
    expected = [
        record and plain({**record, "marks": list(record["marks"].items())})
        for record in records
    ]
    assert decode(values, MIXED_SCHEMA) == expected


def test_decodes_bytes_written_by_avro_java_library(spark):
    java_avro = spark._jvm.org.apache.avro
    schema = java_avro.Schema.Parser().parse(json.dumps(MIXED_SCHEMA))
    record = {
        "id": -(2**63),
        "ok": True,
        "small": -1,
        "ratio": 6.55,
        "text": "å🧭",
        "colour": "green",
        "tag": "ab",
        "fee": "\xff\x85",
        "size": {"int": 7},
        "detail": {"long": 300},
        "marks": {"dns": 0.5},
        "parts": [{"label": "p", "sizes": [None, {"int": 64}]}],
    }
    json_decoder = java_avro.io.DecoderFactory.get().jsonDecoder(
        schema, json.dumps(record)
    )
    out = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = java_avro.io.EncoderFactory.get().blockingBinaryEncoder(out, None)
    datum = java_avro.generic.GenericDatumReader(schema).read(None, json_decoder)
    java_avro.generic.GenericDatumWriter(schema).write(datum, encoder)
    encoder.flush()

    scalars = (-(2**63), True, -1, 6.55, "å🧭", "green", b"ab", Decimal("-0.0123"), 7)
    nested = ((None, 300), [("dns", 0.5)], [("p", [None, 64])])
    assert decode([bytes(out.toByteArray())], MIXED_SCHEMA) == [
        plain((*scalars, *nested))
    ]


def test_decodes_logical_types():
    def make_logical_type(base_type, name):
        return {"type": base_type, "logicalType": name}

    wide_decimal = {
        **MONEY_TYPE,
        "type": "fixed",
        "name": "Wide",
        "size": 20,
        "precision": 38,
        "scale": 0,
    }
    schema = record_schema(
        day=make_logical_type("int", "date"),
        sent=make_logical_type("long", "timestamp-millis"),
        clock=make_logical_type("long", "local-timestamp-micros"),
        unknown=make_logical_type("long", "lunar-month"),
        wide=wide_decimal,
    )
    values = {"day": -1, "sent": 1500, "clock": -1, "unknown": 4}
    numbers = [(-(10**38) + 1), 10**38, 2**130]
    raw = [
        avro.encode(schema, {**values, "wide": n.to_bytes(20, signed=True)})
        for n in numbers
    ]
    timestamps = (
        datetime(1970, 1, 1, 0, 0, 1, 500_000),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    )
    assert decode(raw, schema) == [
        (date(1969, 12, 31), *timestamps, 4, numbers[0]),
        None,
        None,
    ]


def test_decodes_multi_block_map_with_duplicate_keys():
    schema = record_schema(marks={"type": "map", "values": "int"})
    first_block = b"\x02" + b"\x02a\x02"
    second_block = avro.encode_varint(-2) + b"\x0c" + b"\x02b\x04\x02a\x06"
    oversized_block = avro.encode_varint(2**40) + b"\x00"
    actual = decode(
        [first_block + second_block + b"\x00", b"\x00", first_block, oversized_block],
        schema,
    )
    assert actual == [((("b", 2), ("a", 3)),), ((),), None, None]


def test_fields_resolve_by_name_alias_default_and_promotion():
    old_colour = {**COLOUR_TYPE, "symbols": ["blue", "green", "red"]}
    writer_schema = record_schema(
        dropped=PART_SCHEMA, title="string", count=["null", "int"], colour=old_colour
    )
    reader_schema = record_schema(
        {"name": "heading", "type": ["null", "string"], "aliases": ["title"]},
        {"name": "fee", "type": MONEY_TYPE, "default": "\x01"},
        {
            "name": "tags",
            "type": {"type": "array", "items": "string"},
            "default": ["new"],
        },
        colour={**COLOUR_TYPE, "default": "red"},
        count=["null", "double"],
    )
    dropped = {"label": "x", "sizes": [1, None]}
    values = [
        avro.encode(
            writer_schema,
            {"dropped": dropped, "title": "a", "count": 3, "colour": "green"},
        ),
        avro.encode(
            writer_schema,
            {"dropped": dropped, "title": "", "count": None, "colour": "blue"},
        ),
    ]
    defaults = (Decimal("0.0001"), ("new",))
    expected = [("green", plain(3.0), "a", *defaults), ("red", None, "", *defaults)]
    assert decode(values, writer_schema, reader_schema) == expected


@pytest.mark.parametrize(
    "written_as, value, read_as",
    [
        (["null", "int"], None, "int"),
        ("long", 1, "int"),
        ("string", "1", "long"),
        ({**COLOUR_TYPE, "symbols": ["blue"]}, "blue", COLOUR_TYPE),
    ],
)
def test_value_incompatible_with_reader_schema_gives_null_record(
    written_as, value, read_as
):
    encoded = avro.encode(written_as, value)
    assert decode([encoded], record_schema(x=written_as), record_schema(x=read_as)) == [
        None
    ]


def test_new_field_without_default_gives_null_record():
    assert decode(
        [b"\x02"], record_schema(x="int"), record_schema(x="int", y="int")
    ) == [None]


def test_maps_avro_types_to_spark_types():
    schema = record_schema(
        first=COLOUR_TYPE,
        again="Colour",
        zoom=["float", "null", "double"],
        one=["string"],
    )
    assert to_spark_type(parse_schema(json.dumps(schema))).simpleString() == (
        "struct<first:string,again:string,zoom:double,one:string>"
    )


def test_rejects_recursive_schema():
    with pytest.raises(ValueError, match="recursive"):
        parse_schema(json.dumps(record_schema(next=["null", "Thing"])))


THINGS_SUBJECT = make_subject(
    record_schema(id="int"),
    record_schema({"name": "note", "type": "string", "default": "-"}, id="long"),
)


def test_reports_reason_for_each_decode_failure(spark):
    valid = framed(THINGS_SUBJECT, id=2, note="new")
    # All but the first three values are intentionally corrupted.
    values = [
        framed(THINGS_SUBJECT, 1, id=1),
        valid,
        None,
        b"",
        b"\0\0\0\0",
        b"\1" + valid[1:],
    ]
    values += [
        avro.frame_message(2**32 - 1, b"\2"),
        valid[:5],
        valid[:-1],
        valid + b"\0",
    ]
    decoded_df = decode_framed_avro(make_messages_df(spark, values), THINGS_SUBJECT)
    reasons = ["short_frame"] * 2 + ["bad_magic", "unknown_schema"] + ["bad_record"] * 3
    valid_rows = [((1, "-"), None), ((2, "new"), None), (None, None)]
    assert collect_rows(decoded_df, "record", "reason") == valid_rows + [
        (None, reason) for reason in reasons
    ]


def test_framed_message_in_unframed_topic_is_bad_record(spark):
    framed_value = framed(THINGS_SUBJECT, id=2, note="new")
    decoded_df = decode_avro(
        make_messages_df(spark, [framed_value[5:], framed_value]),
        THINGS_SUBJECT,
        fields=["note"],
    )
    assert collect_rows(decoded_df, "record", "reason") == [
        (("new",), None),
        (None, "bad_record"),
    ]


def test_failfast_error_includes_partition_and_offset(spark):
    messages_df = make_messages_df(spark, [framed(THINGS_SUBJECT, 1, id=1), None, b"?"])
    with pytest.raises(
        SparkRuntimeException, match="short_frame .* partition 0, offset 2"
    ):
        decode_framed_avro(messages_df, THINGS_SUBJECT, mode=FAILFAST).select(
            "record"
        ).collect()


def test_filtering_result_does_not_decode_twice(spark):
    decoded_df = decode_framed_avro(make_messages_df(spark, [None]), THINGS_SUBJECT)
    plan = physical_plan(
        decoded_df.filter("reason IS NULL AND record.id > 0").select("record.*")
    )
    assert plan.count("EvalPython") == 1
    assert "Exchange" not in plan
