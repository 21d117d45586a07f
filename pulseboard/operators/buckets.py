"""Operational metrics per quarter-hour bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import bucket_start, count_likes, count_views, hm_label, wall_clock_literal

FEED_METRICS = ["users_feed", "views", "likes"]
MESSAGE_METRICS = ["users_msg", "messages"]


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.to_date("ts")).withColumn("hm", hm_label("ts"))


def feed_buckets(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """Distinct users, views and likes per bucket that holds a feed row.

    The distinct count is planned as a (bucket, user) pre-aggregation, so the
    shuffle carries one row per user and bucket, not one per action.
    """
    out = (feed.groupBy(bucket_start("time", minutes).alias("ts"))
           .agg(F.count_distinct("user_id").alias("users_feed"),
                count_views().alias("views"), count_likes().alias("likes")))
    return _labelled(out).select("ts", "date", "hm", *FEED_METRICS)


def message_buckets(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Distinct senders and messages with a recipient per bucket holding a message row."""
    out = (messages.groupBy(bucket_start("time", minutes).alias("ts"))
           .agg(F.count_distinct("user_id").alias("users_msg"),
                F.count("receiver_id").alias("messages")))
    return _labelled(out).select("ts", "date", "hm", *MESSAGE_METRICS)


def closed_buckets(df: DataFrame, as_of, minutes: int = 15, time_col: str = "time") -> DataFrame:
    """Rows from yesterday 00:00 up to, but excluding, the bucket still open at ``as_of``."""
    as_of_ts = wall_clock_literal(as_of)
    start = F.date_sub(F.to_date(as_of_ts), 1).cast("timestamp_ntz")
    stop = bucket_start(as_of_ts, minutes)
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < stop))
