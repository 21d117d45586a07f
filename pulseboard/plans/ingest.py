"""Jobs that turn raw inputs into validated tables, keeping rejects aside.

* Feed exports (tab-separated lines) are parsed into typed feed rows and
  appended to ``ingested_feed_actions`` (partitioned by event_date); bad lines
  go to ``feed_dumps_quarantine`` with a reason.  Lines already stored are
  skipped, so rerunning over the same exports adds nothing twice.
* The feed and messenger logs are de-duplicated and validated into
  ``clean_feed_actions`` / ``clean_message_actions`` (partitioned by
  event_date), with rejected rows in a quarantine table.

Each job also stores a one-row count report, so operators can see how much
was repeated, skipped or rejected on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard import schemas
from pulseboard.functions.columns import event_date
from pulseboard.operators import cleaning
from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.sources.sinks import append_rows, empty_stale_partitions, ensure_table, replace_partitions
from pulseboard.sources.storage import ensure_lineage_checkpoints, table_location
from pulseboard.sources.tables import read_feed_actions, read_feed_dumps, read_message_actions

# Largest list of export files in one run shipped to every task.
DUMP_IDS_BROADCAST_ROWS = 1_000_000

INGESTED = T.StructType([
    T.StructField("dump_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    *schemas.FEED_ACTIONS.fields, T.StructField("event_date", T.DateType()),
])
QUARANTINE = T.StructType([
    T.StructField("dump_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])
LEDGER = T.StructType([T.StructField("dump_id", T.LongType())])


def _new_lines(lines: DataFrame, path: str, schema: T.StructType, begun: DataFrame) -> DataFrame:
    """``lines`` that the table at ``path`` has not, looking only at dumps ``begun`` earlier."""
    if begun.isEmpty():
        return lines
    first, last = begun.agg(F.min("dump_id"), F.max("dump_id")).first()
    stored = (lines.sparkSession.read.schema(schema).parquet(path).where(F.col("dump_id").between(first, last))
              .select("dump_id", "line_no").join(broadcast_if_small(begun, DUMP_IDS_BROADCAST_ROWS), "dump_id", "left_semi"))
    return lines.join(stored, ["dump_id", "line_no"], "left_anti")


def ingest_dump_lines(spark: SparkSession, dumps: DataFrame, target: str, quarantine: str, ledger: str,
                      report: str | None = None) -> DataFrame:
    """Parse ``dumps``, append new parsed lines to ``target`` and quarantine bad ones.

    ``ledger`` lists the dumps whose loading has begun.  Only their lines may be
    stored already, be it that an export arrives in parts or that a run is
    repeated; for new dumps no stored row is read.  Returns the counts of
    parsed, skipped and bad lines of this input.
    """
    ensure_lineage_checkpoints(spark)
    for path, schema, partition in ((target, INGESTED, "event_date"), (quarantine, QUARANTINE, "dump_id")):
        ensure_table(spark, path, schema, (partition,))
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    classified = cleaning.parse_feed_dumps(dumps)
    dump_ids = dumps.select("dump_id").distinct().checkpoint()
    known = spark.read.schema(LEDGER).parquet(ledger)
    begun = dump_ids.join(known, "dump_id", "left_semi").checkpoint()
    dump_ids.join(begun, "dump_id", "left_anti").write.mode("append").parquet(ledger)
    fresh = _new_lines(cleaning.parsed_lines(classified), target, INGESTED, begun).withColumn("event_date", F.to_date("time"))
    append_rows(fresh.select(*INGESTED.fieldNames()), target)
    bad = _new_lines(cleaning.bad_lines(classified), quarantine, QUARANTINE, begun)
    append_rows(bad.select(*QUARANTINE.fieldNames()), quarantine, ("dump_id",))
    counts = cleaning.line_counts(classified)
    if report is None:
        return counts.checkpoint()
    counts.write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def ingest_feed_dumps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    target = table_location(spark, source_dir, "ingested_feed_actions")
    ingest_dump_lines(spark, read_feed_dumps(spark, source_dir), target,
                      table_location(spark, source_dir, "feed_dumps_quarantine"),
                      table_location(spark, source_dir, "feed_dumps_begun"),
                      table_location(spark, source_dir, "feed_dumps_ingest_report"))
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INGESTED).parquet(path).select(*cleaning.PARSED_COLUMNS)


def clean_log_job(spark: SparkSession, log: DataFrame, split, valid: Column, name: str, source_dir: str) -> DataFrame:
    """Split ``log`` into clean and rejected rows and store both, replacing each day of the log.

    ``valid`` tells the rows that ``split`` keeps.  Days of the log that have no
    clean (or no rejected) rows any more lose those of earlier runs.
    """
    ensure_lineage_checkpoints(spark)
    target = table_location(spark, source_dir, f"clean_{name}")
    quarantine = table_location(spark, source_dir, f"{name}_quarantine")
    days = (log.groupBy(event_date("time").alias("event_date"))
            .agg(F.count("*").alias("rows"), F.count_if(valid).alias("valid")).checkpoint())  # a row for each date
    stored = []
    for rows, path, has_rows in zip(split(log), (target, quarantine), (F.col("valid") > 0, F.col("rows") > F.col("valid"))):
        ensure_table(spark, path, rows.schema)  # a log may have no rejected rows at all
        # A day's rows go to few tasks, which AQE splits where they are many, so that a day has few files.
        replace_partitions(rows.hint("rebalance", "event_date"), path)
        known = spark.read.schema(rows.schema).parquet(path).join(F.broadcast(days), "event_date", "left_semi")
        empty_stale_partitions(known, days.where(has_rows), path)
        stored.append(spark.read.schema(rows.schema).parquet(path))
    # Counted from the stored days, so the log is de-duplicated only once.
    clean_rows, invalid_rows = (rows.join(F.broadcast(days), "event_date", "left_semi").select(F.count("*")).scalar()
                                for rows in stored)
    counts = days.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).select(
        "rows", clean_rows.alias("clean_rows"), invalid_rows.alias("invalid_rows")).withColumn(
        "repeated_rows", F.col("rows") - F.col("clean_rows") - F.col("invalid_rows"))
    counts.write.mode("overwrite").parquet(table_location(spark, source_dir, f"clean_{name}_report"))
    return stored[0]


def run_clean_feed_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = clean_log_job(spark, read_feed_actions(spark, source_dir), cleaning.split_feed_actions,
                           cleaning.has_valid_action(), "feed_actions", source_dir)
    return stored.select(*schemas.FEED_ACTIONS.fieldNames(), "event_date")


def run_clean_message_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = clean_log_job(spark, read_message_actions(spark, source_dir), cleaning.split_message_actions,
                           cleaning.has_receiver(), "message_actions", source_dir)
    return stored.select(*schemas.MESSAGE_ACTIONS.fieldNames(), "event_date")


def run_ingest_feed_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_feed_dumps_job(spark, source_dir)
