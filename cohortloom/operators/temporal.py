"""Temporal joins between events and anchors (patient index dates)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.time import add_days, in_window, period_number
from cohortloom.operators.frames import explode_rows, union_all
from cohortloom.operators.joins import find_hot_key_hashes, join_lookup, prune_by_ranges
from cohortloom.operators.sizing import (
    fits_broadcast,
    is_large,
    is_tiny,
    estimate_task_count,
)

INDEX_DATE = "index_date"

# Longer periods replicate fewer events into the previous period; shorter ones reduce hot-key skew.
_WINDOWS_PER_PERIOD = 8
_EVENTS_PER_TASK = 1_000_000
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def latest_non_null(time_col: str, value: Column) -> Column:
    """Aggregate to the latest non-null value, as a struct of ``time`` and ``value``.

    Ties on time resolve to the larger value, so the result does not depend on row order.
    """
    timestamped_value = F.struct(F.col(time_col).alias("time"), value.alias("value"))
    return F.max(F.when(value.isNotNull(), timestamped_value))


def get_latest_per_group(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row in each group that sorts last by ``order_cols``.

    Spark keeps one row per group and task before the shuffle, so large groups do not cause skew.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    ranked_df = df.withColumn("_place", F.row_number().over(latest_first))
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


def point_in_time_join(
    events: DataFrame,
    anchors: DataFrame,
    key_col: str,
    time_col: str,
    days_before: int | None = None,
    days_after: int = 0,
    anchor_time: str = INDEX_DATE,
) -> DataFrame:
    """Join events to their key's single anchor and keep those within its time window.

    By default the window is all history up to the anchor. Both bounds are inclusive, and a null
    time on either side matches nothing.
    """
    joined_df = join_lookup(events, anchors, [key_col])
    return joined_df.filter(
        in_window(F.col(time_col), F.col(anchor_time), days_before, days_after)
    )


def prune_to_anchor_windows(
    events: DataFrame,
    time_col: str,
    anchors: DataFrame,
    days_before: int = 0,
    days_after: int = 0,
) -> DataFrame:
    """Apply ``prune_by_ranges`` to events, using the time ranges covered by the anchor windows."""
    bounds = [add_days(F.col(INDEX_DATE), days) for days in (-days_before, days_after)]
    return prune_by_ranges(events, time_col, anchors.select(bounds))


def get_latest_values(
    events: DataFrame,
    anchors: DataFrame,
    key_col: str,
    time_col: str,
    value_exprs: Mapping[str, Column],
    lookback_days: int | None = None,
) -> DataFrame:
    """Return each key with its latest non-null values as of its single anchor.

    Keys with no event in their window are omitted. One aggregation selects and pivots the values.
    """
    in_window_df = point_in_time_join(
        events, anchors.select(key_col, INDEX_DATE), key_col, time_col, lookback_days
    )
    return in_window_df.groupBy(key_col).agg(
        *[
            latest_non_null(time_col, value)["value"].alias(name)
            for name, value in value_exprs.items()
        ]
    )


def asof_join(
    anchors: DataFrame,
    events: DataFrame,
    key_col: str,
    time_col: str,
    value_exprs: Mapping[str, Column],
    lookback_days: int,
    period_days: int = 90,
) -> DataFrame:
    """Return distinct ``anchors`` with their latest non-null values, allowing many anchors per key.

    Joining on the key alone would pair every anchor of a patient with every event. Instead, events
    are aggregated to one row per key and timestamp, each anchor is exploded into the calendar
    periods that its window overlaps, and values are forward-filled within each key and period.
    The cost is linear in anchors plus events, and each key's history is partitioned by period.
    Hot keys use one-day periods to limit skew.
    """
    hot_key_hashes = find_hot_key_hashes(events, [key_col]) if is_large(events) else []
    is_hot_key = F.xxhash64(F.col(key_col).cast(events.schema[key_col].dataType)).isin(
        hot_key_hashes
    )
    period_length = F.when(is_hot_key, 1).otherwise(period_days)
    anchor_time = F.col(INDEX_DATE)
    window_start = add_days(anchor_time, -lookback_days)
    event_values_df = (
        events.filter(F.col(time_col).isNotNull())
        .groupBy(key_col, F.col(time_col).alias("_time"))
        .agg(*[F.max(value).alias(name) for name, value in value_exprs.items()])
        .withColumn("_period", period_number(F.col("_time"), period_length))
    )
    periods = F.sequence(
        period_number(window_start, period_length),
        period_number(anchor_time, period_length),
    )
    anchor_periods_df = anchors.select(
        "*",
        anchor_time.alias("_time"),
        F.explode_outer(periods).alias("_period"),
        F.lit(True).alias("_is_anchor"),
    )
    fill_window = (
        Window.partitionBy(key_col, "_period")
        .orderBy("_time", F.asc_nulls_first("_is_anchor"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = union_all([event_values_df, anchor_periods_df]).select(
        *anchors.columns,
        "_is_anchor",
        *[
            F.last(name, ignorenulls=True).over(fill_window).alias(name)
            for name in value_exprs
        ],
        *[
            F.max(F.when(F.col(name).isNotNull(), F.col("_time")))
            .over(fill_window)
            .alias(f"_{name}_at")
            for name in value_exprs
        ],
    )

    def latest_in_window(name: str) -> Column:
        observed_at = F.col(f"_{name}_at")
        return F.max_by(name, F.when(observed_at >= window_start, observed_at)).alias(
            name
        )

    return (
        filled_df.filter("_is_anchor")
        .groupBy(anchors.columns)
        .agg(*map(latest_in_window, value_exprs))
    )


def _assign_anchor_periods(anchors: DataFrame, days: int) -> DataFrame:
    """Add the ``_period`` in which each anchor's window starts."""
    return anchors.withColumn(
        "_period", period_number(F.col(INDEX_DATE), _WINDOWS_PER_PERIOD * days)
    )


def _explode_event_periods(events: DataFrame, time_col: str, days: int) -> DataFrame:
    """Explode each event into the one or two periods in which a window containing it can start."""
    start_bounds = [add_days(F.col(time_col), -days), F.col(time_col)]
    periods = F.sequence(
        *[period_number(start, _WINDOWS_PER_PERIOD * days) for start in start_bounds]
    )
    return events.withColumn("_period", F.explode(periods))


def aggregate_follow_up(
    anchors: DataFrame,
    events: DataFrame,
    key_col: str,
    time_col: str,
    kind_col: str,
    days: int,
) -> DataFrame:
    """For each distinct anchor, aggregate its key's events from the anchor to ``days`` days later.

    Adds ``event_count``, ``kind_count`` (distinct values of ``kind_col``) and ``first_time``.
    Windows may overlap; the aggregation takes one shuffle and never builds event-anchor pairs.
    A reverse-time sweep within each key and calendar period adds 1 at each event's time and
    subtracts 1 ``days`` days earlier. The distinct count changes only when that event is the only
    one of its kind in the window. Each anchor takes the running totals at its own time.
    """
    partition_cols = [key_col, "_period"]
    timestamp = F.col("_time")
    delta = F.col("_step")
    anchor_periods_df = _assign_anchor_periods(anchors, days).select(
        *partition_cols,
        F.col(INDEX_DATE).alias("_time"),
        F.struct(anchors.columns).alias("_anchor"),
    )
    event_periods_df = _explode_event_periods(
        events.filter(F.col(key_col).isNotNull()), time_col, days
    )
    event_periods_df = event_periods_df.select(
        *partition_cols, F.col(time_col).alias("_time"), F.col(kind_col).alias("_kind")
    )
    if fits_broadcast(anchor_periods_df.select(partition_cols)):
        timeline_df = union_all(
            [
                event_periods_df.join(
                    F.broadcast(anchor_periods_df.select(partition_cols)),
                    partition_cols,
                    "left_semi",
                ),
                anchor_periods_df,
            ]
        )
    else:
        timeline_df = union_all([event_periods_df, anchor_periods_df]).repartition(
            estimate_task_count(events, _EVENTS_PER_TASK), *partition_cols
        )

    # Sort anchors first, so that periods without an anchor can be detected and filtered out.
    is_event = F.col("_anchor").isNull()
    kind_window = Window.partitionBy(partition_cols).orderBy(is_event, "_kind", "_time")

    def distinct_count_delta(offset: int) -> Column:
        neighbor_kind, neighbor_time = (
            F.lag(name, offset).over(kind_window) for name in ("_kind", "_time")
        )
        is_duplicate_kind = (neighbor_kind == F.col("_kind")) & in_window(
            neighbor_time, timestamp, days, days
        )
        return F.when(is_duplicate_kind | F.col("_kind").isNull(), 0).otherwise(1)

    flags = {
        "_wanted": ~F.first(is_event).over(kind_window.rowsBetween(*_CUMULATIVE_FRAME))
    }
    flags |= {"_enters": distinct_count_delta(-1), "_leaves": distinct_count_delta(1)}
    delta_rows = explode_rows(
        [
            {
                "_time": timestamp,
                "_step": is_event.cast("int"),
                "_kinds": F.col("_enters"),
            },
            {
                "_time": add_days(timestamp, -days),
                "_step": -1,
                "_kinds": -F.col("_leaves"),
            },
        ]
    )
    sweep_window = (
        Window.partitionBy(partition_cols)
        .orderBy(timestamp.desc(), delta.desc())
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    event_count = F.sum(delta).over(sweep_window)
    first_event_time = F.min(F.when(delta == 1, timestamp)).over(sweep_window)
    totals = {
        "event_count": event_count,
        "kind_count": F.sum("_kinds").over(sweep_window),
        "first_time": F.when(event_count > 0, first_event_time).cast(
            events.schema[time_col].dataType
        ),
    }
    return (
        timeline_df.withColumns(flags)
        .filter("_wanted")
        .select(*partition_cols, "_anchor", delta_rows)
        .filter(is_event | (delta == 0))
        .withColumns(totals)
        .filter(~is_event)
        .select(*partition_cols, "_anchor", *totals)
        .distinct()
        .select("_anchor.*", *totals)
    )


def find_affected_anchors(
    anchors: DataFrame, events: DataFrame, key_col: str, time_col: str, days: int
) -> DataFrame:
    """Return a superset of the anchors whose ``aggregate_follow_up`` result ``events`` can change."""
    join_keys = [key_col, "_period"]
    event_periods_df = _explode_event_periods(events, time_col, days).select(join_keys)
    # Only tiny inputs are worth a sizing pass; otherwise Spark picks the join from shuffle statistics.
    # Measure before deduplicating, since measuring the distinct rows would shuffle them twice.
    should_broadcast = is_tiny(events) and fits_broadcast(event_periods_df)
    affected_periods_df = (
        F.broadcast(event_periods_df.distinct())
        if should_broadcast
        else event_periods_df.distinct()
    )
    anchors = prune_by_ranges(
        anchors, INDEX_DATE, events.select(add_days(F.col(time_col), -days), time_col)
    )
    return (
        _assign_anchor_periods(anchors, days)
        .join(affected_periods_df, join_keys, "left_semi")
        .select(anchors.columns)
    )
