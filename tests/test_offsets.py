"""Test offset arithmetic at slice boundaries and at 64-bit bitmap word boundaries."""

import random
from itertools import pairwise

import pytest

from landfall.operators import sequences
from landfall.reports.offsets import count_in_ranges, offset_gaps
from landfall.sources.topics import MESSAGE_SCHEMA
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_df, make_message

SPARSE_OFFSETS = sorted(random.Random(2).sample(range(600, 900), 200))
OFFSETS = [0, 63, 64, 127, 192, *range(256, 512), 513, *SPARSE_OFFSETS, 2**40]


@pytest.fixture
def messages(spark, monkeypatch):
    monkeypatch.setattr(sequences, "COUNTER_SLICE_BITS", 2)
    rows = [make_message(offset, None, minute=offset % 1000) for offset in OFFSETS]
    return make_df(spark, MESSAGE_SCHEMA, [*rows, make_message(1, None, partition=1)])


def test_finds_all_offset_gaps(messages):
    gaps = [
        (a + 1, b, b - a - 1, at(a % 1000), at(b % 1000)) for a, b in pairwise(OFFSETS)
    ]
    assert_same_rows(
        offset_gaps(messages), [("things", 0, *gap) for gap in gaps if gap[2]]
    )


def test_overlapping_ranges_are_counted_separately(spark, messages):
    bounds = [-70, 0, 1, 63, 64, 128, 130, 512, 700, 2**39, 2**40, 2**41]
    ranges = [
        (topic, 0, a, b)
        for topic in ("things", "gone")
        for a in bounds
        for b in bounds
        if a < b
    ]
    schema = "topic string, partition_no int, from_offset bigint, until_offset bigint"
    expected = [
        (
            topic,
            0,
            a,
            b,
            sum(a <= offset < b for offset in OFFSETS) if topic == "things" else 0,
        )
        for topic, _, a, b in ranges
    ]
    assert_same_rows(
        count_in_ranges(make_df(spark, schema, ranges), messages, "n"), expected
    )
