"""Tests that compare the temporal operators, which avoid pairwise joins, with brute-force references."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortloom.operators import temporal
from cohortloom.operators.frames import create_local_dataframe
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows,
    get_file_io_bytes,
    get_query_plan,
    settings,
)

ANCHOR_SCHEMA = "anchor int, key int, index_date timestamp_ntz"
EVENT_SCHEMA = "key int, at timestamp_ntz, kind int, value double"


@pytest.fixture(scope="module")
def timeline():
    """Generate anchors and events on a coarse time grid around 1970, so ties and window boundary hits are common."""
    rng = random.Random(3)

    def random_timestamp():
        jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1]))
        return datetime(1969, 12, 10) + timedelta(hours=12 * rng.randrange(90)) + jitter

    def random_key():
        return rng.choice([1, 1, 1, 2, 3, rng.randrange(30)])

    anchors = [
        (anchor_id, random_key(), random_timestamp()) for anchor_id in range(200)
    ]
    values = [None, -1.0, 2.0, 5.5]
    events = [
        (random_key(), random_timestamp(), rng.randrange(4), rng.choice(values))
        for _ in range(450)
    ]
    events += [(random_key(), None, 0, 9.0) for _ in range(20)]
    return anchors, events + events[:50]


def filter_events_in_window(events, key, start, end):
    return [
        e for e in events if e[0] == key and e[1] is not None and start <= e[1] <= end
    ]


@pytest.mark.parametrize("lookback, period", [(3, 2), (0, 5), (10, 90)])
def test_asof_join(spark, timeline, lookback, period, either_size):
    anchors, events = timeline

    def get_latest_value(key, index_date, kind):
        window_events = filter_events_in_window(
            events, key, index_date - timedelta(lookback), index_date
        )
        readings = [
            (ts, value)
            for _, ts, k, value in window_events
            if k == kind and value is not None
        ]
        return max(readings, default=(None, None))[1]

    value_exprs = {
        f"kind_{k}": F.when(F.col("kind") == k, F.col("value")) for k in (0, 1)
    }
    joined_df = temporal.asof_join(
        create_local_dataframe(spark, anchors, ANCHOR_SCHEMA),
        create_local_dataframe(spark, events, EVENT_SCHEMA),
        "key",
        "at",
        value_exprs,
        lookback,
        period,
    )
    assert_rows(
        joined_df,
        [
            (*a, get_latest_value(*a[1:], 0), get_latest_value(*a[1:], 1))
            for a in anchors
        ],
    )


@pytest.mark.parametrize("days", [1, 2])
def test_aggregate_follow_up(spark, timeline, days, either_size):
    anchors, events = timeline
    expected = []
    for anchor_id, key, index_date in anchors:
        window_events = filter_events_in_window(
            events, key, index_date, index_date + timedelta(days)
        )
        first_ts = min((event[1] for event in window_events), default=None)
        expected.append(
            (
                anchor_id,
                key,
                index_date,
                len(window_events),
                len({event[2] for event in window_events}),
                first_ts,
            )
        )
    input_dfs = (
        create_local_dataframe(spark, anchors, ANCHOR_SCHEMA),
        create_local_dataframe(spark, events, EVENT_SCHEMA),
    )
    assert_rows(
        temporal.aggregate_follow_up(*input_dfs, "key", "at", "kind", days), expected
    )
    affected_ids = {
        row.anchor
        for row in temporal.find_affected_anchors(
            *input_dfs, "key", "at", days
        ).collect()
    }
    assert affected_ids >= {row[0] for row in expected if row[3]}


def test_aggregate_follow_up_shuffles_large_input_once_without_materializing(
    spark, timeline
):
    anchors_df = create_local_dataframe(spark, timeline[0], ANCHOR_SCHEMA)
    events_df = create_local_dataframe(spark, timeline[1], EVENT_SCHEMA)
    io_bytes_before = get_file_io_bytes(spark)
    with settings(spark, LARGE_INPUT_CONF):
        plan = get_query_plan(
            temporal.aggregate_follow_up(anchors_df, events_df, "key", "at", "kind", 2)
        )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert get_file_io_bytes(spark) == io_bytes_before


def test_aggregate_follow_up_never_matches_null_keys_or_times_but_counts_null_kinds(
    spark, either_size
):
    start = datetime(2150, 1, 1)
    next_day = datetime(2150, 1, 2)
    anchors = [(1, 1, start), (2, None, start), (3, 1, None), (None, None, None)]
    events = [
        (1, start, None),
        (1, next_day, 5),
        (1, next_day, 5),
        (None, start, 6),
        (1, None, 7),
    ]
    input_dfs = (
        create_local_dataframe(spark, anchors, ANCHOR_SCHEMA),
        create_local_dataframe(spark, events, "key int, at timestamp_ntz, kind int"),
    )
    assert_rows(
        temporal.aggregate_follow_up(*input_dfs, "key", "at", "kind", 2),
        [
            (*anchors[0], 3, 1, start),
            *[(*anchor, 0, 0, None) for anchor in anchors[1:]],
        ],
    )
