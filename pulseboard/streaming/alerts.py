"""Live anomaly alerts: score each newly closed bucket as it is emitted.

Closed buckets from :mod:`pulseboard.streaming.buckets` reach
``foreachBatch``.  The verdict on a bucket needs at most the eight rows of its
metric before it.  Those are the state that each micro-batch leaves behind for
the next, so none reads older rows.  A micro-batch

1. scores its buckets with the trailing interquartile band, after the rows
   that the one before it left,
2. stores the verdicts and queues one outbox message per alert, and
3. leaves the last eight rows of each metric.

Every write replaces what the same batch wrote before, and the state that a
batch reads is never where it writes, so a batch replayed after a failure gives
the same rows.  Buckets close in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard import schemas
from pulseboard.operators import anomaly
from pulseboard.operators.buckets import FEED_METRICS, MESSAGE_METRICS
from pulseboard.sources.sinks import ensure_table, replace_partitions, write_outbox
from pulseboard.sources.storage import checkpoint_location, ensure_lineage_checkpoints, table_location
from pulseboard.streaming.buckets import feed_bucket_stream, message_bucket_stream
from pulseboard.streaming.sources import read_log_stream

STATE = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])
VERDICTS = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("up", T.DoubleType()), T.StructField("is_alert", T.IntegerType()),
    T.StructField("change", T.DoubleType()), T.StructField("message", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
# Rows of history a verdict can depend on: five for the quartiles, two more
# for the trailing smoothing of the fences, one for the change.
HISTORY_ROWS = 8


def score_batch(batch: DataFrame, batch_id: int, metrics: list[str], state_path: str,
                verdict_path: str, outbox_path: str) -> None:
    """Store the verdicts on one micro-batch of closed buckets, and the state for the next."""
    spark = batch.sparkSession
    ensure_lineage_checkpoints(spark)
    # Two slots take turns: one holds what the batch before left, the other what this one leaves.
    before, after = (f"{state_path}/slot={number % 2}" for number in (batch_id - 1, batch_id))
    new = anomaly.to_series(batch, metrics).withColumn("new", F.lit(True)).checkpoint()
    series = new
    if batch_id > 0:
        series = new.unionByName(spark.read.schema(STATE).parquet(before).withColumn("new", F.lit(False)))
    verdicts = (anomaly.with_alert_message(anomaly.detect_anomalies(series)).where("new")
                .withColumn("batch_id", F.lit(batch_id).cast("long")).select(*VERDICTS.fieldNames()).checkpoint())
    ensure_table(spark, verdict_path, VERDICTS, ("batch_id",))
    replace_partitions(verdicts, verdict_path, ("batch_id",))
    alerts = verdicts.where(F.col("is_alert") == 1).select(
        F.lit("alert").alias("kind"), F.col("metric").alias("key"), F.col("ts"), F.col("message").alias("text"))
    write_outbox(alerts, outbox_path)
    anomaly.latest_rows(series, HISTORY_ROWS).select(*STATE.fieldNames()).coalesce(1).write.mode("overwrite").parquet(after)


def start_alert_stream(buckets: DataFrame, metrics: list[str], state_path: str, verdict_path: str,
                       outbox_path: str, checkpoint: str, available_now: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, batch_id, metrics, state_path, verdict_path, outbox_path)

    writer = (buckets.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_metric_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run both log streams to the end of the arrived files and return every verdict so far."""
    verdict_tables = []
    for kind, stream, metrics in (
        ("feed", feed_bucket_stream(read_log_stream(spark, source_dir, "feed_actions", schemas.FEED_ACTIONS)),
         FEED_METRICS),
        ("message", message_bucket_stream(
            read_log_stream(spark, source_dir, "message_actions", schemas.MESSAGE_ACTIONS)), MESSAGE_METRICS),
    ):
        name = f"stream_{kind}_alerts"
        state = table_location(spark, source_dir, f"{name}_state")
        verdicts = table_location(spark, source_dir, f"{name}_verdicts")
        # Each stream replaces outbox partitions by bucket time, so each has
        # its own outbox; a shared one would let one stream erase the other's
        # alerts for the same quarter hour.
        outbox = table_location(spark, source_dir, f"{name}_outbox")
        query = start_alert_stream(stream, metrics, state, verdicts, outbox,
                                   checkpoint_location(spark, source_dir, name))
        query.awaitTermination()
        verdict_tables.append(spark.read.schema(VERDICTS).parquet(verdicts))
    return verdict_tables[0].unionByName(verdict_tables[1]).drop("batch_id")
