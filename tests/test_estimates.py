"""Validate sketches, samples and models against exact results and held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from landfall.functions.frequent import frequent_items
from landfall.plans import topic_health, web_events
from landfall.plans.dataset import TOPIC_TABLES
from landfall.reports import bounce, sketches
from landfall.reports.forecast import forecast_next_week
from landfall.reports.topics import sample_partitions
from landfall.sources.topics import MESSAGE_SCHEMA
from tests.expected.tables import Tables, group_by, position
from tests.support.compare import assert_same_rows, physical_plan, collect_rows
from tests.support.rows import make_df, make_message, utc

MINUTES_PER_WEEK = 7 * 24 * 60


@pytest.fixture(scope="module")
def tables(data_root):
    return Tables(str(data_root / "sf0.1"))


def test_distinct_key_estimates_are_within_five_percent(spark, tables):
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(topic_health.approx_distinct_keys(spark, tables.folder))
    }
    for topic, table in TOPIC_TABLES.items():
        cumulative_keys = set()
        for day, messages in group_by(
            tables.rows(table), lambda m: m["msg_time"].date()
        ).items():
            keys = {m["msg_key"] for m in messages} - {None}
            cumulative_keys |= keys
            count, *estimates = actual.pop((topic, day))
            assert count == len(messages)
            assert estimates == pytest.approx(
                [len(keys), len(cumulative_keys)], rel=0.05, abs=3
            )
    assert not actual


def test_sketches_count_empty_keys_and_ignore_null_keys(spark):
    keys = [None, b"", b"", b"\xff"]
    messages = [
        make_message(n, None, key=key, minute=1440 * min(n, 2))
        for n, key in enumerate(keys)
    ]
    messages_df = make_df(spark, MESSAGE_SCHEMA, messages)
    estimates_df = sketches.estimate_distinct_keys(
        sketches.daily_key_sketches(messages_df)
    )
    assert_same_rows(
        estimates_df.drop("topic", "msg_day"), [(1, 0, 0), (1, 1, 1), (2, 2, 2)]
    )
    assert_same_rows(
        sketches.find_hot_keys(messages_df).drop("topic"),
        [(b"", 2, 3), (b"\xff", 1, 3)],
    )


def test_hot_key_estimates_are_within_error_bounds(spark, tables):
    hot_keys = group_by(
        collect_rows(topic_health.approx_hot_keys(spark, tables.folder)),
        lambda row: row[0],
    )
    for topic in ("hits", "accounts", "app-events"):
        counts = Counter(m["msg_key"] for m in tables.rows(TOPIC_TABLES[topic]))
        del counts[None]
        total = counts.total()
        assert {key for key, n in counts.items() if n >= 0.01 * total} <= {
            r[1] for r in hot_keys[topic]
        }
        for _, key, estimate, keyed_count in hot_keys[topic]:
            assert keyed_count == total and counts[key] >= 0.005 * total
            assert abs(estimate - counts[key]) <= 0.0025 * total


def test_delay_percentiles_are_within_rank_error(spark, tables):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(web_events.approx_ingest_delay(spark, tables.folder))
    }
    timestamped_events = [
        event for event in tables.rows("web_events") if event["event_time"]
    ]
    for day, events in group_by(
        timestamped_events, lambda event: event["ingested_at"].date()
    ).items():
        delays = sorted(
            (e["ingested_at"] - e["event_time"]) // timedelta(seconds=1) for e in events
        )
        n, *estimates, max_delay = actual.pop(day)
        assert (n, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            ranks = range(
                bisect_left(delays, estimate) + 1, bisect_right(delays, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)
    assert not actual


def test_sample_matches_source_rows_and_spans_each_partition(spark, tables):
    sample_df = topic_health.sample_topic(spark, tables.folder)
    sampled_rows = collect_rows(sample_df)
    messages = {position(m): m for m in tables.rows("hit_messages")}
    partitions = group_by(sorted(messages), lambda pos: pos[0])
    assert Counter(row[0] for row in set(sampled_rows)) == dict.fromkeys(partitions, 20)
    for row in sampled_rows:
        source = messages[row[:2]]
        assert row[2:] == (
            source["msg_time"],
            source["msg_value"],
            len(partitions[row[0]]),
        )
    lower_half_count = sum(
        partitions[row[0]].index(row[:2]) < row[4] / 2 for row in sampled_rows
    )
    assert 0.35 <= lower_half_count / len(sampled_rows) <= 0.65
    assert "20, Partial" in physical_plan(sample_df)


def test_sample_is_independent_of_row_order(spark):
    messages = [make_message(n, None, partition=min(n, 1)) for n in range(50)]
    forward_df, reversed_df = (
        sample_partitions(make_df(spark, MESSAGE_SCHEMA, rows), 3)
        for rows in (messages, messages[::-1])
    )
    assert_same_rows(forward_df, collect_rows(reversed_df))
    assert forward_df.count() == 4


def test_forecast_beats_mean_baseline_on_held_out_week(spark, tables):
    forecast_pdf = (
        topic_health.forecast_topic_volume(spark, tables.folder).toArrow().to_pandas()
    )
    for topic in ("hits", "accounts", "app-events"):
        hourly_counts = Counter(
            (m["msg_time"] - datetime(2024, 3, 1)) // timedelta(hours=1)
            for m in tables.rows(TOPIC_TABLES[topic])
        )
        week_pdf = forecast_pdf[forecast_pdf.topic == topic].sort_values("hour_start")
        assert list(week_pdf.actual) == [
            hourly_counts[hour] for hour in range(504, 672)
        ]
        training_mean = sum(hourly_counts[hour] for hour in range(504)) / 504
        mae = (week_pdf.forecast - week_pdf.actual).abs().mean()
        assert mae <= 0.75 * (week_pdf.actual - training_mean).abs().mean()


def test_forecast_is_fit_only_on_training_window(spark):
    training_rows = [make_message(n, None, minute=60) for n in range(3)]
    out_of_window_rows = [
        make_message(9, None, minute=-1),
        make_message(10, None, minute=MINUTES_PER_WEEK + 60),
    ]
    out_of_window_rows += [
        make_message(11, None, minute=MINUTES_PER_WEEK, topic="newcomer")
    ]
    forecast_df = forecast_next_week(
        make_df(spark, MESSAGE_SCHEMA, training_rows + out_of_window_rows), utc(0), 1
    )
    assert_same_rows(
        forecast_df.select("actual", "forecast"), [(1, 3.0), *[(0, 0.0)] * 167]
    )


def test_bounce_model_meets_auc_threshold_on_held_out_sessions(spark, tables):
    scored_pdf = web_events.predict_bounce(spark, tables.folder).toArrow().to_pandas()
    events_pdf = pd.DataFrame(tables.rows("web_events")).dropna(
        subset=["event_time", "is_bounce", "is_entry"]
    )
    entries_pdf = events_pdf[events_pdf.is_entry].sort_values(
        ["ingested_at", "event_time", "is_bounce"]
    )
    holdout_pdf = entries_pdf.drop_duplicates("event_id", keep="last").query(
        "event_time >= '2024-03-22'"
    )
    assert sorted(zip(scored_pdf.event_id, scored_pdf.is_bounce)) == sorted(
        zip(holdout_pdf.event_id, holdout_pdf.is_bounce)
    )

    bounce_count = scored_pdf.is_bounce.sum()
    rank_sum = scored_pdf.bounce_score.rank()[scored_pdf.is_bounce].sum()
    concordant_pairs = rank_sum - bounce_count * (bounce_count + 1) / 2
    assert concordant_pairs / (bounce_count * (len(scored_pdf) - bounce_count)) >= 0.68


def test_bounce_model_scores_null_and_unseen_features(spark, work):
    schema = "site_id long, device string, traffic_source string, load_ms long, is_bounce boolean"
    training_rows = [
        (1, "phone", None, 9000, True),
        (1, "desktop", "search", None, False),
    ] * 20
    bounce.train_bounce_model(make_df(spark, schema, training_rows), work.path("model"))
    scoring_rows = [
        *training_rows[:2],
        (None,) * 5,
        (99, "", "new", -5, None),
        (1, None, None, 2**63 - 1, None),
    ]
    scored_df = bounce.with_bounce_score(
        make_df(spark, schema, scoring_rows), work.path("model")
    )
    scores = [row.bounce_score for row in scored_df.collect()]
    assert scores[0] > 0.5 > scores[1] and all(0 <= score <= 1 for score in scores)


def test_frequent_items_rejects_threshold_below_sketch_precision(spark):
    with pytest.raises(ValueError, match="shares below"):
        frequent_items(spark.range(1).id, 1e-6)
