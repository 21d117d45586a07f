"""Expressions over log columns: action labels, dates, quarter-hour buckets, ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_literal(ts) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, its ISO text or a Column.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    if isinstance(ts, dt.datetime):
        ts = ts.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(ts)).cast("timestamp_ntz")


def action_of(col: str | Column = "action") -> Column:
    """The action as the app meant it: clients send ' View', 'LIKE' and so on."""
    return F.lower(F.trim(_col(col)))


def is_view(col: str | Column = "action") -> Column:
    return action_of(col) == F.lit("view")


def is_like(col: str | Column = "action") -> Column:
    return action_of(col) == F.lit("like")


def count_views(col: str | Column = "action") -> Column:
    """Number of rows that are views; rows with other or null actions add 0."""
    return F.count_if(F.coalesce(is_view(col), F.lit(False)))


def count_likes(col: str | Column = "action") -> Column:
    return F.count_if(F.coalesce(is_like(col), F.lit(False)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """Floating-point num / den, NULL when den is 0 or NULL (never inf or NaN)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def event_date(col: str | Column = "time") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(col))


def bucket_start(col: str | Column = "time", minutes: int = 15) -> Column:
    """Start of the fixed bucket holding ``col``; buckets start on the hour.

    A time exactly on a boundary opens its bucket.  The result keeps the input
    type, so wall-clock (timestamp_ntz) input gives wall-clock buckets.
    """
    return F.window(_col(col), f"{minutes} minutes").getField("start")


def hm_label(col: str | Column = "ts") -> Column:
    """24-hour 'HH:mm' label of a timestamp."""
    return F.date_format(_col(col), "HH:mm")
