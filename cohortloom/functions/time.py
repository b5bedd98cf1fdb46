"""Expressions for dates and timestamps without a time zone. A day is always 24 hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_days(time: Column, days: int) -> Column:
    """Shift a date or timestamp by whole days, keeping its type and its time of day."""
    return time + F.expr(f"INTERVAL {int(days)} DAYS") if days else time


def in_window(
    time: Column, anchor: Column, days_before: int | None, days_after: int = 0
) -> Column:
    """Check whether ``time`` falls in the inclusive window around ``anchor``.

    The window has no lower bound if ``days_before`` is ``None``.
    """
    within_end = time <= add_days(anchor, days_after)
    return (
        within_end
        if days_before is None
        else within_end & (time >= add_days(anchor, -days_before))
    )


def period_number(time: Column, days: Column | int) -> Column:
    """Return the index of the ``days``-day period containing ``time``, from the Unix epoch."""
    return F.floor(F.unix_date(time.cast("date")) / days)
