"""Tests that operators stay correct and distribute work evenly when keys are skewed."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.operators import chains, sequences
from landfall.operators.chains import follow_links
from landfall.operators.joins import (
    broadcast_if_small,
    join_by_key,
    semi_join_keys,
    key_stats,
)
from landfall.operators.per_key import first_per_key, last_per_key
from landfall.operators.sequences import Ordering
from landfall.storage import materialize
from tests.expected.tables import find_root
from tests.support.compare import assert_same_rows, physical_plan, collect_rows
from tests.support.rows import at, make_df


@contextmanager
def configured(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return rows split equally between a hot key, null keys and uniformly distributed keys.

    Most hot-key rows also share the same timestamp.
    """
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 10)
    monkeypatch.setattr(sequences, "COUNTER_SLICE_BITS", 5)
    rng = random.Random(5)

    def make_row(n):
        key = ("hot", None, f"k{rng.randrange(60)}")[n % 3]
        time = at(5000 if n % 3 == 0 and n > 90 else rng.randrange(-9000, 9000))
        return key, time, n - 400, rng.choice([None, *range(-5, 5)])

    return make_df(
        spark,
        "key string, time timestamp, n bigint, x bigint",
        map(make_row, range(900)),
    )


@pytest.mark.parametrize("order_by", [["time", "n"], ["n"]])
def test_sliced_windows_match_native_window_functions(skewed, order_by):
    x, slice_sizes = F.col("x"), []

    def apply_windows(df, ordering):
        slices = ordering.sliced(df).groupBy("key", *ordering.slice_columns)
        slice_sizes.extend(collect_rows(slices.count(), "count"))
        df = sequences.with_running_sum(df, ordering, "total", F.col("n"))
        df = sequences.with_running_max(ordering.settled(df), ordering, "highest", x)
        df = sequences.with_forward_fill(ordering.settled(df), ordering, "carried", x)
        return sequences.with_neighbours(ordering.settled(df), ordering, ["x"])

    if order_by == ["n"]:
        sliced_df = apply_windows(skewed, Ordering.by_counter(["key"], "n"))
    else:
        sliced_df = sequences.apply_in_time_order(
            skewed, ["key"], order_by, apply_windows
        )
    key_window = Window.partitionBy("key").orderBy(*order_by)
    native_exprs = [
        F.sum("n"),
        F.max(x),
        F.last(x, True),
        F.lag(F.struct(x)),
        F.lead(F.struct(x)),
    ]
    assert_same_rows(
        sliced_df,
        collect_rows(skewed, "*", *[expr.over(key_window) for expr in native_exprs]),
    )
    assert max(slice_sizes) <= (32,)


def test_unskewed_keys_use_single_shuffle(spark):
    def apply_windows(df, ordering):
        summed_df = sequences.with_running_sum(df, ordering, "y", F.lit(1))
        return sequences.with_neighbours(ordering.settled(summed_df), ordering, ["y"])

    df = spark.range(5000).selectExpr(
        "id % 500 AS key", "timestamp_seconds(id) AS time", "id"
    )
    result_df = sequences.apply_in_time_order(
        df, ["key"], ["time", "id"], apply_windows
    )
    assert physical_plan(result_df).count("Exchange") == 1


def test_deduplication_by_key_uses_partial_aggregation(spark):
    df = make_df(
        spark, "`a.b` string, rank int", [("k", None), ("k", 1), (None, 3), (None, 2)]
    )
    assert_same_rows(first_per_key(df, ["a.b"], ["rank"]), [("k", None), (None, 2)])
    last_df = last_per_key(df, ["a.b"], ["rank"], copies=F.count("*"))
    assert_same_rows(last_df, [("k", 1, 2), (None, 3, 2)])
    assert "partial_max_by" in physical_plan(last_df)


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_by_key(df, lookup_df, ["key"], "left")
        assert sum(first_id == 0 for *_, first_id in collect_rows(joined_df)) == 20_000
    assert "skew=true" in physical_plan(joined_df)


def test_broadcasts_only_when_measured_size_is_small(spark):
    df = spark.range(1000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(df.join(broadcast_if_small(df), "id"))
        assert "Broadcast" not in physical_plan(
            df.join(broadcast_if_small(df, 5000), "id")
        )


def test_semi_join_pushes_down_key_range_and_matches_null_keys(spark):
    schema = "id bigint, time timestamp"
    rows = [(1, at(0)), (5, at(1)), (6, at(2)), (7, at(3)), (None, at(2)), (6, None)]
    table_df = materialize(make_df(spark, schema, rows))
    for lookup_keys in ([], rows[4:], [rows[1], rows[3]]):
        matched_df = semi_join_keys(table_df, make_df(spark, schema, lookup_keys))
        assert_same_rows(matched_df, lookup_keys)
    assert "GreaterThanOrEqual(id,5)" in physical_plan(matched_df)


def test_semi_join_accepts_precomputed_key_stats(spark):
    table_df = materialize(spark.range(10))
    key_filter = F.col("id").isin(5, 7)
    stats = table_df.select(key_stats(table_df, where=key_filter)).first()[0]
    matched_df = semi_join_keys(table_df, table_df.filter(key_filter), stats)
    assert_same_rows(matched_df, [(5,), (7,)])
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,7)" in physical_plan(
        matched_df
    )


def test_follow_links_handles_long_chains_cycles_and_dangling_links(spark, monkeypatch):
    # Lower the threshold so that early iterations shuffle and only the final ones broadcast.
    monkeypatch.setattr(chains, "BROADCAST_BYTES", 3000)
    links = {"c0": None, "self": "self", "b0": "nowhere", "": "c0", "t0": "r0"}
    links |= {f"c{n}": f"c{n - 1}" for n in range(1, 70)}
    links |= {f"b{n}": f"b{n - 1}" for n in range(1, 20)}
    links |= {f"r{n}": f"r{(n + 1) % 7}" for n in range(7)}
    links |= {f"t{n}": f"t{n - 1}" for n in range(1, 10)}
    links |= {f"star{n}": "" for n in range(100)}
    roots_df = follow_links(
        make_df(spark, "id string, link string", links.items()), "id", "link"
    )
    assert_same_rows(roots_df, [(node, *find_root(links, node)) for node in links])
