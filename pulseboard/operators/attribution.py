"""Which users stand behind an alert: the events of its quarter hour and the one before, by profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import bucket_start, count_likes, count_views
from pulseboard.operators.activity import PROFILE
from pulseboard.operators.anomaly import detect_anomalies


def profile_buckets(feed: DataFrame, messages: DataFrame, minutes: int = 15) -> DataFrame:
    """``(metric, ts, gender, age, os, events)``: views, likes and messages per bucket and profile.

    A profile that only did other things in a bucket has a row with 0 events,
    so every bucket of a log is there.
    """
    keys = [bucket_start("time", minutes).alias("ts"), *PROFILE]
    feed_counts = feed.groupBy(*keys).agg(count_views().alias("views"), count_likes().alias("likes"))
    message_counts = messages.groupBy(*keys).agg(F.count("receiver_id").alias("messages"))
    return (feed_counts.unpivot(["ts", *PROFILE], ["views", "likes"], "metric", "events")
            .unionByName(message_counts.unpivot(["ts", *PROFILE], ["messages"], "metric", "events")))


def alert_breakdown(counts: DataFrame) -> DataFrame:
    """For every bucket that alerts, its events and those of the bucket before, by profile value.

    ``counts`` are :func:`profile_buckets`.  For each alert and dimension the
    values' ``current`` and ``previous`` events add up to the metric's; values
    without an event in either bucket are left out.  Only the counts of alerting
    buckets and their predecessors are joined, at most two for each bucket.
    """
    by_metric = Window.partitionBy("metric").orderBy("ts")
    series = counts.groupBy("metric", "ts").agg(F.sum("events").cast("double").alias("value"))
    alerts = (detect_anomalies(series).withColumn("before", F.lag("ts").over(by_metric)).where(F.col("is_alert") == 1)
              .select("metric", F.col("ts").alias("alert"), F.inline(F.array(*(
                  F.struct(F.col(at).alias("ts"), F.lit(at == "ts").alias("now")) for at in ("ts", "before"))))))
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("dimension_value"))
                       for name in PROFILE])

    def events(now: bool) -> F.Column:
        return F.sum(F.when(F.col("now") == now, F.col("events")).otherwise(0))

    return (counts.where(F.col("events") > 0).join(alerts, ["metric", "ts"])
            .select("metric", "alert", "now", "events", F.inline(values))
            .groupBy("metric", F.col("alert").alias("ts"), "dimension", "dimension_value")
            .agg(events(True).alias("current"), events(False).alias("previous"))
            .withColumn("delta", F.col("current") - F.col("previous")))
