"""Visits to the app: runs of a user's actions without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import count_likes, count_views, bucket_start

COUNTS = ["views", "likes", "messages"]


def user_sessions(feed: DataFrame, messages: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Start, end and counts of every session across feed and messenger.

    A pause longer than ``pause_minutes`` ends a session.  Actions within one
    fixed span of that length can't be parted, so each user's rows are first
    combined by span, before the shuffle; a user of very many actions then has
    no more rows than spans.
    """
    span = ["user_id", bucket_start("time", pause_minutes).alias("span")]
    ends = [F.min("time").alias("first"), F.max("time").alias("last")]
    spans = (feed.groupBy(*span).agg(*ends, count_views().alias("views"), count_likes().alias("likes"))
             .unionByName(messages.groupBy(*span).agg(*ends, F.count("*").alias("messages")), allowMissingColumns=True)
             .groupBy("user_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                             *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS)))
    by_user = Window.partitionBy("user_id").orderBy("span")
    # Without an earlier span there is no pause, and the first session has number 0.
    begins = F.col("first") - F.lag("last").over(by_user) > F.expr(f"INTERVAL '{pause_minutes}' MINUTE")
    return (spans.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int"))
            .withColumn("session", F.sum("begins").over(by_user)).groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *(F.sum(c).alias(c) for c in COUNTS)).drop("session"))
