"""Quarter-hour metrics on the live logs, each bucket emitted once when it closes.

Exact distinct users per bucket are counted in two chained aggregations: per
(bucket, user) first, then per bucket.  Both keep their state in the
checkpoint, and the watermark (15 minutes behind the largest event time seen)
decides when a bucket is final; rows arriving behind it may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard import schemas
from pulseboard.functions.columns import hm_label, is_like, is_view
from pulseboard.sources.storage import checkpoint_location, table_location
from pulseboard.streaming.sources import event_time, read_log_stream, wall_clock

LATENESS = "15 minutes"


def _windowed(stream: DataFrame, minutes: int, lateness: str) -> DataFrame:
    return (stream.withColumn("_et", event_time("time")).withWatermark("_et", lateness)
            .withColumn("_w", F.window("_et", f"{minutes} minutes")))


def _finish(per_bucket: DataFrame, metrics: list[str]) -> DataFrame:
    ts = wall_clock(F.col("_w.start"))
    return per_bucket.select(ts.alias("ts"), F.to_date(ts).alias("date"), hm_label(ts).alias("hm"), *metrics)


def feed_bucket_stream(feed: DataFrame, minutes: int = 15, lateness: str = LATENESS) -> DataFrame:
    """Streaming feed buckets: ts, date, hm, users_feed, views, likes."""
    per_user = (_windowed(feed, minutes, lateness)
                .groupBy("_w", "user_id")
                .agg(F.count_if(F.coalesce(is_view(), F.lit(False))).alias("views"),
                     F.count_if(F.coalesce(is_like(), F.lit(False))).alias("likes")))
    per_bucket = per_user.groupBy("_w").agg(
        F.count("*").alias("users_feed"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    return _finish(per_bucket, ["users_feed", "views", "likes"])


def message_bucket_stream(messages: DataFrame, minutes: int = 15, lateness: str = LATENESS) -> DataFrame:
    """Streaming messenger buckets: ts, date, hm, users_msg, messages."""
    per_user = (_windowed(messages, minutes, lateness)
                .groupBy("_w", "user_id").agg(F.count("receiver_id").alias("messages")))
    per_bucket = per_user.groupBy("_w").agg(F.count("*").alias("users_msg"),
                                            F.sum("messages").alias("messages"))
    return _finish(per_bucket, ["users_msg", "messages"])


def start_bucket_sink(buckets: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append closed buckets to the Parquet table at ``target`` (exactly once)."""
    writer = (buckets.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    if kind == "feed":
        stream = feed_bucket_stream(read_log_stream(spark, source_dir, "feed_actions", schemas.FEED_ACTIONS))
    else:
        stream = message_bucket_stream(
            read_log_stream(spark, source_dir, "message_actions", schemas.MESSAGE_ACTIONS))
    name = f"stream_{kind}_buckets"
    target = table_location(spark, source_dir, name)
    query = start_bucket_sink(stream, target, checkpoint_location(spark, source_dir, name))
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(target)


def run_stream_feed_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process every arrived feed file and return the bucket table."""
    return _run(spark, source_dir, "feed")


def run_stream_message_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process every arrived messenger file and return the bucket table."""
    return _run(spark, source_dir, "message")
