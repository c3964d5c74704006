import random

import pytest
from pyspark.sql import functions as F

from landfall.functions import json_text
from landfall.functions.json_values import object_loader, serialize_json
from landfall.operators.decode import decode_text
from landfall.operators.events import decode_app_events, parse_json_objects
from landfall.operators.notices import validate_notifications
from landfall.reports.json_shapes import profile_json_shapes
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.json_objects import EXTREME_MEMBERS, read_object
from tests.support.rows import at, make_messages_df

VALID_OBJECTS = [
    "{}",
    ' \n{"a" : [1, {"b": null}]}\t',
    """{'a': 'say "hi"', "it's": 'it\\'s'}""",
    '{"a":1,"a":2}',
    '{"end":"","items":[],"error":"x"}',
    r'{"a":"\\","b":"\"","c":"\u00e5\/"}',
    '{"a":-0.50e+3,"b":123456789012345678901234567890}',
]
# Intentionally malformed or non-object JSON.
INVALID_OBJECTS = [
    *[
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{",
        '{"a',
        "upstream timed out",
        "\ufeff{}",
    ],
    *["{} x", "{}{}", "{},{}", '{},{"end":""}]}', '{}],"items":[{}', "{}]", "{},"],
    *[
        "{a:1}",
        "{1:2}",
        "{1.5:2}",
        '{"a":01}',
        '{"a":1.}',
        '{"a":+1}',
        '{"a":NaN}',
        '{"a":1,}',
    ],
    *['{"a":"line\nbreak"}', r'{"a":"\x"}', '{"a":True}', '{"a":1/**/}', '{"a":"b\'}'],
]


def generate_mutations(count: int) -> list[str]:
    """Return JSON objects mutated by one random edit each; some remain valid."""
    rng = random.Random(7)
    texts = [rng.choice(VALID_OBJECTS) for _ in range(count)]
    insertions = ["", *"\"'\\{}[],:0e. a"]
    positions = [rng.randrange(len(text)) for text in texts]
    return [
        text[:pos] + rng.choice(insertions) + text[pos + rng.randrange(2) :]
        for text, pos in zip(texts, positions)
    ]


@pytest.mark.parametrize(
    "members, as_written", [((), False), (("a", "b"), False), (("a",), True)]
)
def test_spark_and_python_parsers_agree_on_object_validity(spark, members, as_written):
    mutations = generate_mutations(3000)
    texts = VALID_OBJECTS + INVALID_OBJECTS + mutations
    expected = [True] * len(VALID_OBJECTS) + [False] * len(INVALID_OBJECTS)
    expected += [read_object(text.encode()) is not None for text in mutations]

    parsed_df = parse_json_objects(make_messages_df(spark, texts), members, as_written)
    valid_in_spark = [
        is_valid for (is_valid,) in collect_rows(parsed_df, F.isnull("reason"))
    ]
    valid_in_python = [event is not None for event in map(object_loader(), texts)]
    assert [text for text, a, b in zip(texts, valid_in_spark, expected) if a != b] == []
    assert [
        text for text, a, b in zip(texts, valid_in_python, expected) if a != b
    ] == []


@pytest.mark.parametrize(
    "text, rendered",
    [
        (
            "{ 'b' : 1.50 , \"a\" : [ -0, 1E3, null, true ] }",
            '{"b":1.50,"a":[-0,1E3,null,true]}',
        ),
        ('{"a":1,"b":2,"a":{}}', '{"a":{},"b":2}'),
        (r'{"\u00e5":"\/\u001F\u000a\u2028\u007f"}', '{"å":"/\\u001f\\n\\u2028\x7f"}'),
        (r'{"a":"\ud83e\udded \ud83e"}', '{"a":"🧭 \ufffd"}'),
    ],
)
def test_serialization_preserves_key_order_and_number_literals(text, rendered):
    assert serialize_json(object_loader()(text)) == rendered


def test_objects_exceeding_parser_limits_are_validated_consistently(spark):
    inner_texts = VALID_OBJECTS + INVALID_OBJECTS[5:] + generate_mutations(150)
    texts = [
        f'{{"id":"x","a":{"[" * 12_000}{text}{"]" * 12_000}}}' for text in inner_texts
    ]
    expected = [
        read_object(f'{{"a":[[[{text}]]]}}'.encode()) is not None
        for text in inner_texts
    ]
    texts += [
        f'{{"id":"x",{member}}}{suffix}'
        for suffix in (" ", "]")
        for member in EXTREME_MEMBERS
    ]
    expected += [True] * 3 + [False] * 3

    events = list(map(object_loader(), texts))
    assert [event is not None for event in events] == expected
    assert all(serialize_json(events[n]) == texts[n].strip() for n in (0, -6, -5, -4))
    actual = collect_rows(
        decode_app_events(make_messages_df(spark, texts)), "record.event_ref"
    )
    assert actual == [("x" if is_object else None,) for is_object in expected]


def test_typical_values_skip_python_parser_fallback(spark, monkeypatch):
    monkeypatch.setattr(json_text, "object_loader", lambda: lambda text: 1 / 0)
    texts = [
        *VALID_OBJECTS,
        *INVALID_OBJECTS,
        f'{{"a":"{"x" * 50_000}"}}',
        "[" * 50_000,
    ]
    reasons = collect_rows(parse_json_objects(make_messages_df(spark, texts)), "reason")
    assert reasons.count((None,)) == len(VALID_OBJECTS) + 1


def test_skeleton_preserves_object_validity(spark):
    texts = ['{"a1":"x","b":[10,-0.05]}', '{"a1":"\\n","b":[0,-73.9]}']
    texts += INVALID_OBJECTS + generate_mutations(3000)
    skeleton_col = json_text.skeleton(F.col("msg_value").cast("string"))
    skeletons = [
        text for (text,) in collect_rows(make_messages_df(spark, texts), skeleton_col)
    ]
    assert skeletons[0] == skeletons[1] == '{"a1":"","b":[1,-1.1]}'
    load = object_loader()
    assert [load(text) is None for text in skeletons] == [
        load(text) is None for text in texts
    ]


def test_invalid_bytes_become_replacement_characters(spark):
    # The first two values are intentionally invalid UTF-8.
    values = [b"\xff\xfeA", b"\xe2\x82A", "\ufffd".encode(), b"", None]
    actual = collect_rows(
        decode_text(make_messages_df(spark, values)), "value_text", "repaired"
    )
    assert actual[:2] == [("\ufffd\ufffdA", True), ("\ufffdA", True)]
    assert actual[2:] == [("\ufffd", False), ("", False), (None, False)]


def test_field_with_mismatched_type_decodes_to_null(spark):
    amounts = {
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        '"7"': None,
        "7.0": None,
        "1e2": None,
        "[7]": None,
        '1,"amount_cents":2': 2,
    }
    texts = [f'{{"body":{{"amount_cents":{literal}}}}}' for literal in amounts]
    texts += [r'{"body":"{\"amount_cents\":7}"}', '{"body":[{"amount_cents":7}]}']
    texts += ['{"body":{"amount_cents":7},"body":null}', '{"Body":{"amount_cents":7}}']
    actual = collect_rows(
        decode_app_events(make_messages_df(spark, texts)), "record.amount_cents"
    )
    assert actual == [
        (amount,) for amount in [*amounts.values(), None, None, None, None]
    ]


def test_string_fields_are_preserved_and_timestamps_are_validated(spark):
    texts = [
        r'{"id":"","type":" A/\"b\" ","acc\u006funt":"x","at":"2024-03-01T00:01:00.000Z"}',
        '{"id":7,"type":{"a":"b"},"account":true,"at":"2024-02-30T00:00:00.000Z"}',
        '{"id":"a","id":null,"at":"2024-03-01T00:01:00Z"}',
    ]
    actual = collect_rows(decode_app_events(make_messages_df(spark, texts)), "record.*")
    assert actual == [("", ' A/"b" ', "x", at(1), None), (None,) * 5, (None,) * 5]


def test_validate_notifications_returns_file_names_and_rejection_reasons(spark):
    cases = {
        r'{"body":{"name":"lake\/a b+1.parquet"}}': ("lake/a b+1.parquet", None),
        "{'body':{'name':'lake/q'}}": ("lake/q", None),
        '{"body":{"name":1.50}}': ("1.50", "refused_path"),
        '{"body":{"name":true}}': ("true", "refused_path"),
        '{"body":{"name":""}}': ("", "refused_path"),
        '{"body":{"name":"{a}"}}': ("{a}", "refused_path"),
        '{"body":{"name":"LAKE/a"}}': ("LAKE/a", "refused_path"),
        '{"body":{"name":"lake/../a"}}': ("lake/../a", "refused_path"),
        '{"body":{"name":"lake/*"}}': ("lake/*", "refused_path"),
        '{"body":{"name":null}}': (None, "missing_name"),
        '{"body":{"name":{"a":1}}}': (None, "missing_name"),
        '{"body":{"name":["lake/a"]}}': (None, "missing_name"),
        '{"body":"lake/a"}': (None, "missing_name"),
        '[{"body":{"name":"lake/a"}}]': (None, "not_json_object"),
    }
    notifications_df = validate_notifications(
        make_messages_df(spark, [*cases, None]), "lake/"
    )
    assert collect_rows(notifications_df, "file_name", "reason") == list(cases.values())


def test_shape_profile_counts_values_and_messages(spark):
    texts = [
        '{"a":[{"b":1},{"b":2},{"b":1e0}],"c":1,"c":null}',
        "[1]",
        None,
        '{"a":[],"A":true}',
    ]
    assert_same_rows(
        profile_json_shapes(make_messages_df(spark, texts)),
        [
            ("$.a", "array", 2, 2, at(0), at(3)),
            ("$.a[]", "object", 3, 1, at(0), at(0)),
            ("$.a[].b", "integer", 2, 1, at(0), at(0)),
            ("$.a[].b", "number", 1, 1, at(0), at(0)),
            ("$.c", "null", 1, 1, at(0), at(0)),
            ("$.A", "boolean", 1, 1, at(3), at(3)),
        ],
    )
