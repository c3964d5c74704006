import csv
import io
import random
from itertools import batched

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from landfall.functions.strict import parse_strict
from landfall.operators.csv_files import (
    MATCH_BY_NAME,
    MATCH_BY_POSITION,
    MATCH_EXACT,
    decode_csv,
)
from landfall.reports.files import audit_csv_files, infer_csv_columns
from landfall.sources.landing import PACKED_TEXT_FILE_SCHEMA
from landfall.sources.text_parts import split_csv_parts
from tests.support.compare import assert_same_rows, physical_plan, collect_rows
from tests.support.rows import at, make_df

CSV_SCHEMA = "id bigint, note string, ok boolean"


def make_files_df(spark, *texts):
    rows = [(f"f{n}", at(-n), text) for n, text in enumerate(texts)]
    return make_df(spark, PACKED_TEXT_FILE_SCHEMA, rows)


def decode_csv_texts(spark, *texts, match=MATCH_EXACT, columns=CSV_SCHEMA):
    return decode_csv(make_files_df(spark, *texts), StructType.fromDDL(columns), match)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trips_text_written_by_stdlib_csv_writer(spark, line_end):
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\n", "\r\n", "\\", " ", "å", "🧭", "\0", "x"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(800)
    ]
    rows.append(['"a,' * 100_000, "", "long"])
    out = io.StringIO()
    csv.writer(out, lineterminator=line_end).writerows([["a", "b", "c"], *rows])
    decoded_df = decode_csv_texts(
        spark, out.getvalue(), columns="a string, b string, c string"
    )
    actual = collect_rows(decoded_df.filter("record_no > 0"), "record.*")
    assert actual == [tuple(field or None for field in row) for row in rows]


def test_split_file_decodes_to_same_records_as_whole_file(spark):
    rng = random.Random(4)
    # Use random text so that blocks end inside quotes, between CR and LF, and after stray quotes.
    tokens = ['"', '""', ',"', '",', ",", "\n", "\r\n", "\r", "1", "true"]
    headers = ['\ufeff"id",note,ok\r\n', "\nid,note,ok\n"]
    texts = [headers[n % 2] + "".join(rng.choices(tokens, k=300)) for n in range(60)]
    parts = [
        (f"f{n}", at(-n), *part)
        for n, text in enumerate(texts)
        for part in split_csv_parts(map("".join, batched(text, n + 1)))
    ]
    assert len(parts) > 3 * len(texts)
    parts_schema = "file_name string, arrived_at timestamp, records_before bigint, file_text string"
    split_df = decode_csv(
        make_df(spark, parts_schema, parts), StructType.fromDDL(CSV_SCHEMA)
    )
    split_df = split_df.drop("records_before")
    whole_df = decode_csv_texts(spark, *texts)
    actual_df, expected_df = (
        df.filter("record_no > 0").drop("file") for df in (split_df, whole_df)
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_malformed_record_does_not_affect_other_records(spark):
    # Records 2 to 5 are intentionally malformed.
    lines = [
        "\ufeffid,note,ok",
        '1,"",TRUE',
        "",
        "2,short",
        "x,both,maybe",
        "id,note,ok",
    ]
    lines += ['5,5" disk,false,extra', '6,7" disk,', "7,no line end,False"]
    actual = collect_rows(
        decode_csv_texts(spark, "\r\n".join(lines)),
        "record_no",
        "record",
        "reason",
        "column_name",
    )
    assert actual == [
        (0, None, None, None),
        (1, (1, None, True), None, None),
        (2, None, "field_count", None),
        (3, None, "bad_value", "id"),
        (4, None, "bad_value", "id"),
        (5, None, "field_count", None),
        (6, (6, '7" disk', None), None, None),
        (7, (7, "no line end", False), None, None),
    ]


def test_rejected_file_yields_one_row_with_full_content(spark):
    texts = ["", "\ufeff\n\r\n", "note,id,ok\nx,1,true\n", "id,,ok\n", "id,note,ok\n"]
    reasons = ["empty_file", "empty_file", "bad_header", "bad_header"]
    actual = collect_rows(
        decode_csv_texts(spark, *texts), "record_no", "reason", "content"
    )
    assert actual == [*[(0, *pair) for pair in zip(reasons, texts)], (0, None, None)]


def test_matching_by_name(spark):
    decoded_df = decode_csv_texts(
        spark,
        "ok,new,id,id\ntrue,x,1,2\ntrue,x,1\n",
        "ID,other\n1,2\n",
        match=MATCH_BY_NAME,
    )
    assert collect_rows(decoded_df, "record", "reason", "file.*") == [
        (None, None, 2, ("note",), ("new",)),
        ((1, None, True), None, None, None, None),
        (None, "field_count", None, None, None),
        (None, "bad_header", 1, ("id", "note", "ok"), ("ID", "other")),
    ]


def test_matching_by_position_pads_and_truncates_records(spark):
    decoded_df = decode_csv_texts(
        spark,
        'any\n1\n1,2,3\n""\n',
        "",
        match=MATCH_BY_POSITION,
        columns="a string, b string",
    )
    assert collect_rows(decoded_df.filter("record_no > 0"), "record.*") == [
        ("1", None),
        ("1", "2"),
        (None, None),
    ]
    assert decoded_df.filter("reason IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "type_name, fitting, misfits",
    [
        (
            "bigint",
            ["-0", "007", str(-(2**63))],
            [str(2**63), "+1", " 1", "1\n", "1.0", "１", "-"],
        ),
        ("double", ["1", "-1.5e-3", "1E999"], ["NaN", "Infinity", "1d", "0x1", "1,5"]),
        ("decimal(4,2)", ["12.5", "-0.01"], ["123.4", "0.001"]),
        ("boolean", ["true", "FaLsE"], ["1", "yes", "t", "true "]),
        ("date", ["2024-02-29"], ["2023-02-29", "2024-2-9", "2024"]),
        (
            "timestamp",
            ["2024-02-29T23:59:59.999999Z", "0001-01-01T00:00:00.000000Z"],
            [
                "2024-02-30T00:00:00.000000Z",
                "2024-03-01T24:00:00.000000Z",
                "2024-03-01T00:00:00Z",
            ],
        ),
    ],
)
def test_parse_strict_accepts_one_format_per_type(spark, type_name, fitting, misfits):
    texts_df = make_df(spark, "text string", [(text,) for text in fitting + misfits])
    parsed = parse_strict(F.col("text"), DataType.fromDDL(type_name))
    assert collect_rows(texts_df.filter(parsed.isNotNull())) == [
        (text,) for text in fitting
    ]


def test_decode_plan_has_no_shuffle_or_python_udf(spark):
    plan = physical_plan(
        decode_csv_texts(spark, "").filter("record.id IN (1, 2)").select("record.*")
    )
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_audit_counts_records_and_links_duplicates_to_first_upload(spark):
    csv_text = 'id,note,ok\n1,"two\nlines",true\n\nx,,\n'
    files_df = make_files_df(spark, csv_text, csv_text, "a,b\n1,2\n", "")
    assert_same_rows(
        audit_csv_files(files_df, StructType.fromDDL(CSV_SCHEMA)),
        [
            ("f0", "ok", 2, 1, "f1"),
            ("f1", "ok", 2, 1, None),
            ("f2", "bad_header", 1, 0, None),
            ("f3", "empty_file", 0, 0, None),
        ],
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    timestamp = "2024-03-05T10:00:00.123456Z"
    text = f"a,b,,d,e,f\n1,1,true,{timestamp},1,\nignored\n,{2**63},FALSE,,true,\n"
    names = ["a", "b", None, "d", "e", "f"]
    types = ["bigint", "double", "boolean", "timestamp", "string", "string"]
    expected = zip(["f0"] * 6, range(1, 7), names, types, [1, 2, 2, 1, 2, 0])
    assert_same_rows(infer_csv_columns(make_files_df(spark, text, "")), expected)
