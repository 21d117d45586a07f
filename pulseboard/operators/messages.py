"""Messenger counters per day: sent by sender profile, received by recipient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import event_date

PROFILE = ["gender", "age", "os"]


def messages_sent_daily(messages: DataFrame, approx: bool = False) -> DataFrame:
    """Messages sent and distinct recipients per (event_date, sender, gender, age, os).

    Rows with no recipient still count as sent.  With ``approx`` the distinct
    recipients are a HyperLogLog sketch estimate, clamped to the number of
    rows that name a recipient, so an empty set stays 0.  The sketch keeps
    exact hash lists while a set is small (the common case per sender and
    day) and about 1% error beyond; per-group sketches also merge, which
    lets the count roll up to coarser periods without re-reading rows.
    """
    if approx:
        estimate = F.round(F.hll_sketch_estimate(F.hll_sketch_agg("receiver_id", 14)))
        users_sent = F.least(estimate.cast("long"), F.count("receiver_id"))
    else:
        users_sent = F.count_distinct("receiver_id")
    return (messages.groupBy(event_date("time").alias("event_date"), "user_id", *PROFILE)
            .agg(F.count("*").alias("messages_sent"), users_sent.cast("long").alias("users_sent")))


def messages_received_daily(messages: DataFrame) -> DataFrame:
    """Messages received and distinct senders per (event_date, recipient as user_id)."""
    return (messages.where(F.col("receiver_id").isNotNull())
            .groupBy(event_date("time").alias("event_date"), F.col("receiver_id").alias("user_id"))
            .agg(F.count("*").alias("messages_received"),
                 F.count_distinct("user_id").alias("users_received")))


def first_profile_flag(df: DataFrame, nulls_last: bool = True) -> DataFrame:
    """Mark each user's first profile of the day in ascending (gender, age, os) order."""
    order = [F.asc_nulls_last(c) if nulls_last else F.asc(c) for c in PROFILE]
    w = Window.partitionBy("event_date", "user_id").orderBy(*order)
    return df.withColumn("is_first", F.row_number().over(w) == 1)


def attach_received(groups: DataFrame, received: DataFrame, keep_receive_only: bool) -> DataFrame:
    """Put a user's received counts on their first profile of the day, 0 on the others.

    With ``keep_receive_only`` a user who only received gets one row with a
    NULL profile.  One join on (event_date, user_id); the window that picks
    the first profile shares its partitioning, so the groups are shuffled once.
    """
    flagged = first_profile_flag(groups)
    recv = received.withColumn("is_first", F.lit(True))
    how = "full" if keep_receive_only else "left"
    cond = ((flagged["event_date"] == recv["event_date"]) & (flagged["user_id"] == recv["user_id"])
            & flagged["is_first"] & recv["is_first"])
    joined = flagged.alias("g").join(recv.alias("r"), cond, how)
    measures = [c for c in groups.columns if c not in ("event_date", "user_id", *PROFILE)]
    return joined.select(
        F.coalesce(F.col("g.event_date"), F.col("r.event_date")).alias("event_date"),
        F.coalesce(F.col("g.user_id"), F.col("r.user_id")).alias("user_id"),
        *[F.col(f"g.{c}").alias(c) for c in PROFILE],
        *[F.coalesce(F.col(f"g.{c}"), F.lit(0)).cast("long").alias(c) for c in measures],
        F.coalesce(F.col("r.messages_received"), F.lit(0)).cast("long").alias("messages_received"),
        F.coalesce(F.col("r.users_received"), F.lit(0)).cast("long").alias("users_received"),
    )


def message_user_daily(messages: DataFrame) -> DataFrame:
    """Sent and received counts side by side per day, user and sender profile.

    Received counts go to the user's first sent profile of the day (NULLs
    last); users who only received get a row with a NULL profile.
    """
    return attach_received(messages_sent_daily(messages), messages_received_daily(messages),
                           keep_receive_only=True)
