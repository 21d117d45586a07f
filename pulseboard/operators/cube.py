"""The daily cube: per-user feed and messenger counters, then slices by profile.

``user_daily`` joins per-user aggregates, never raw rows, so the join inputs
are already reduced to one row per user, day and profile.  The slices are
one unpivot and one aggregation, a single shuffle for all three dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import count_likes, count_views, event_date
from pulseboard.operators.messages import (
    attach_received, messages_received_daily, messages_sent_daily,
)

PROFILE = ["gender", "age", "os"]
KEYS = ["event_date", "user_id", *PROFILE]
MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]


def _feed_side(feed: DataFrame) -> DataFrame:
    return (feed.groupBy(event_date("time").alias("event_date"), "user_id", *PROFILE)
            .agg(count_views().alias("views"), count_likes().alias("likes")))


def _complete_profile(df: DataFrame) -> DataFrame:
    return df.where(F.col("gender").isNotNull() & F.col("age").isNotNull() & F.col("os").isNotNull())


def user_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day, user and profile: feed and messenger counts of users active in both.

    Only rows with a full profile count on the feed and sent sides; a profile
    is kept when it has feed rows and sent messages that day.  Received counts
    (from every message naming the user) go to the first kept profile.
    """
    feed_side = _feed_side(_complete_profile(feed))
    sent_side = messages_sent_daily(_complete_profile(messages))
    kept = feed_side.join(sent_side, KEYS, "inner")
    out = attach_received(kept, messages_received_daily(messages), keep_receive_only=False)
    return out.select(*KEYS, "views", "likes", "messages_sent", "users_sent",
                      "messages_received", "users_received")


def user_daily_all(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day, user and profile: feed and messenger counts of every user seen in either log.

    NULL profile values form their own groups (matched NULL-safely across the
    two logs); users who only received get one row with a NULL profile.
    """
    feed_side = _feed_side(feed).alias("f")
    sent_side = messages_sent_daily(messages).alias("s")
    cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}")) for k in KEYS]
    both = feed_side.join(sent_side, cond, "full").select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"s.{k}")).alias(k) for k in KEYS],
        *[F.coalesce(F.col(f"f.{c}"), F.lit(0)).alias(c) for c in ("views", "likes")],
        *[F.coalesce(F.col(f"s.{c}"), F.lit(0)).alias(c) for c in ("messages_sent", "users_sent")],
    )
    out = attach_received(both, messages_received_daily(messages), keep_receive_only=True)
    return out.select(*KEYS, "views", "likes", "messages_sent", "users_sent",
                      "messages_received", "users_received")


def dimension_slices(users: DataFrame, dims: Sequence[str] = ("gender", "age", "os"),
                     unknown: str | None = None) -> DataFrame:
    """Sum the six measures per event_date and each dimension's values.

    The long output ``(event_date, dimension, dimension_value, measures)`` is
    the daily cube table's layout.  Values are written as text; with
    ``unknown`` a missing value is reported under that label.
    """
    as_text = users.select("event_date", *MEASURES,
                           *[F.col(d).cast("string").alias(d) for d in dims])
    if unknown is not None:
        as_text = as_text.fillna(unknown, subset=list(dims))
    long = as_text.unpivot(["event_date", *MEASURES], list(dims), "dimension", "dimension_value")
    return (long.groupBy("event_date", "dimension", "dimension_value")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
            .select("event_date", "dimension", "dimension_value", *MEASURES))


def on_day(df: DataFrame, day, time_col: str = "time") -> DataFrame:
    """Rows whose wall-clock time falls on ``day``, as a range the scan can push down."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    stop = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < stop))


def daily_cube(feed: DataFrame, messages: DataFrame, day, population: str = "senders") -> DataFrame:
    """The cube of one day.

    ``population='senders'`` counts users who used the feed and sent messages
    that day; ``'all'`` counts everyone seen in either log, with a missing
    profile value reported as 'unknown'.
    """
    feed_day, msg_day = on_day(feed, day), on_day(messages, day)
    if population == "senders":
        return dimension_slices(user_daily(feed_day, msg_day))
    if population == "all":
        return dimension_slices(user_daily_all(feed_day, msg_day), unknown="unknown")
    raise ValueError(f"population must be 'senders' or 'all', not {population!r}")


def cube_all_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The cube of every day in the logs, each day computed from its own rows only."""
    return dimension_slices(user_daily(feed, messages))
