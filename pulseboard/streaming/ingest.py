"""Continuous parsing of arriving feed export lines.

Each micro-batch of lines is parsed; parsed rows and quarantined lines
are written under ``batch_id=<id>`` partitions, replacing what a replay of
the same batch may have written.  With the file source's offsets in the
checkpoint, a stop and restart resumes at the first unprocessed file, so no
line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard import schemas
from pulseboard.operators import cleaning
from pulseboard.sources.sinks import ensure_table, replace_partitions
from pulseboard.sources.storage import checkpoint_location, table_location
from pulseboard.streaming.sources import read_log_stream


PARSED = T.StructType([*schemas.FEED_DUMPS.fields[:2], *schemas.FEED_ACTIONS.fields, T.StructField("batch_id", T.LongType())])


def ingest_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    ensure_table(batch.sparkSession, target, PARSED, ("batch_id",))  # so that it is there before any line parses
    classified = cleaning.parse_feed_dumps(batch)
    tag = F.lit(batch_id).cast("long").alias("batch_id")
    replace_partitions(cleaning.parsed_lines(classified).select("*", tag), target, ("batch_id",))
    replace_partitions(cleaning.bad_lines(classified).select("*", tag), quarantine, ("batch_id",))


def start_ingest_stream(lines: DataFrame, target: str, quarantine: str, checkpoint: str,
                        available_now: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, target, quarantine)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_ingest_feed_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every arrived export file and return all parsed rows stored so far."""
    target = table_location(spark, source_dir, "stream_ingested_feed_actions")
    quarantine = table_location(spark, source_dir, "stream_feed_dumps_quarantine")
    lines = read_log_stream(spark, source_dir, "feed_dumps", schemas.FEED_DUMPS)
    query = start_ingest_stream(lines, target, quarantine,
                                checkpoint_location(spark, source_dir, "stream_ingest_feed_dumps"))
    query.awaitTermination()
    return spark.read.schema(PARSED).parquet(target).select(*cleaning.PARSED_COLUMNS)
