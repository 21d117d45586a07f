"""The one table behind the product dashboards, kept up to date from the days that changed.

A refresh lists the logs' files and compares them with those of the last one.
New files name the days to work out again; a missing or changed file means
that any day may differ, so all are.  The users of each day are stored as
bitmaps, from which active users and retention follow without the log.  The
list of files is stored last: a refresh that stops half-way is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard import schemas
from pulseboard.functions.columns import event_date
from pulseboard.operators import anomaly, buckets, user_bitmaps
from pulseboard.sources.sinks import ensure_table
from pulseboard.sources.storage import ensure_lineage_checkpoints, table_location
from pulseboard.sources.tables import log_path, read_log

LOGS = {"feed_actions": schemas.FEED_ACTIONS, "message_actions": schemas.MESSAGE_ACTIONS}
FILES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampType()), T.StructField("log", T.StringType()),
])
USER_DAYS = T.StructType([
    T.StructField("bucket", T.LongType()), T.StructField("users", T.BinaryType()), T.StructField("event_date", T.DateType()),
])
DASHBOARD = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("day_offset", T.IntegerType()), T.StructField("value", T.DoubleType()),
    T.StructField("part", T.StringType()),
])
AUDIENCE = "audience"
GRAINS = {"day": "dau", "week": "wau", "month": "mau"}
#: New files whose days are looked up one by one; with more, all days are worked out again.
MOST_NEW_FILES = 10_000


def log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path, length and time of every file of the logs, from their listing alone."""
    feed, messages = (
        spark.read.format("binaryFile").load(log_path(source_dir, log)).select(
            "path", "length", F.col("modificationTime").alias("modified"), F.lit(log).alias("log")) for log in LOGS)
    return feed.unionByName(messages)


def changed_days(spark: SparkSession, files: DataFrame, known: DataFrame) -> list[dt.date] | None:
    """Days that rows of new files fall on; None where all days may have changed."""
    if known.isEmpty() or not known.join(files, known.columns, "left_anti").isEmpty():
        return None
    fresh = files.join(known, known.columns, "left_anti").limit(MOST_NEW_FILES + 1).collect()
    if len(fresh) > MOST_NEW_FILES:
        return None
    days = set()
    for log, schema in LOGS.items():
        if paths := [file["path"] for file in fresh if file["log"] == log]:
            rows = spark.read.schema(schema).parquet(*paths).select(event_date("time").alias("day")).distinct()
            days |= {row["day"] for row in rows.collect()}  # one for each date of the calendar
    return sorted(days)


def _of_days(rows: DataFrame, days: list[dt.date] | None) -> DataFrame:
    if days is None:
        return rows
    first, end = (F.lit(day).cast("timestamp_ntz") for day in (days[0], days[-1] + dt.timedelta(days=1)))
    return rows.where((F.col("time") >= first) & (F.col("time") < end) & event_date("time").isin(days))


def _store(rows: DataFrame, path: str, partition: str, whole: bool) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(partition).parquet(path))


def audience_rows(bitmaps: DataFrame) -> DataFrame:
    """Active users and retention as dashboard rows."""
    names = F.create_map(*(F.lit(x) for pair in GRAINS.items() for x in pair))
    active = user_bitmaps.active_users(bitmaps).select(
        names[F.col("grain")].alias("metric"), F.col("period_start").cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("int").alias("day_offset"), F.col("users").cast("double").alias("value"))
    returning = user_bitmaps.retention(bitmaps).select(
        F.lit("retention").alias("metric"), F.col("cohort_date").cast("timestamp_ntz").alias("ts"), "day_offset",
        F.col("retention").alias("value"))
    return active.unionByName(returning).withColumn("part", F.lit(AUDIENCE))


def operational_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Quarter-hour metrics of both logs as dashboard rows."""
    series = anomaly.to_series(buckets.feed_buckets(feed), buckets.FEED_METRICS).unionByName(
        anomaly.to_series(buckets.message_buckets(messages), buckets.MESSAGE_METRICS))
    return series.select("metric", "ts", F.lit(None).cast("int").alias("day_offset"), "value",
                         F.to_date("ts").cast("string").alias("part"))


def refresh_dashboard(spark: SparkSession, source_dir: str) -> list[dt.date] | None:
    """Bring the dashboard table up to date; returns the days worked out, None for all."""
    ensure_lineage_checkpoints(spark)
    table, user_days, ledger = (table_location(spark, source_dir, name)
                                for name in ("dashboard", "dashboard_user_days", "dashboard_files"))
    for path, schema, partition in ((table, DASHBOARD, "part"), (user_days, USER_DAYS, "event_date"), (ledger, FILES, "log")):
        ensure_table(spark, path, schema, (partition,))
    files = log_files(spark, source_dir).checkpoint()
    days = changed_days(spark, files, spark.read.schema(FILES).parquet(ledger))
    if days == []:
        return days
    feed, messages = (_of_days(read_log(spark, source_dir, log, schema), days) for log, schema in LOGS.items())
    _store(user_bitmaps.daily_bitmaps(feed), user_days, "event_date", days is None)
    _store(operational_rows(feed, messages), table, "part", days is None)
    _store(audience_rows(spark.read.schema(USER_DAYS).parquet(user_days)), table, "part", False)
    _store(files, ledger, "log", True)
    return days


def run_dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """DAU, WAU, MAU, retention and the quarter-hour metrics, as stored after a refresh."""
    refresh_dashboard(spark, source_dir)
    return spark.read.schema(DASHBOARD).parquet(table_location(spark, source_dir, "dashboard")).drop("part")
