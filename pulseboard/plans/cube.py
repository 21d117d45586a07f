"""The daily cube job and its per-user inputs.

The cube table lives at ``<tables>/daily_cube``, partitioned by event_date.
A run replaces only the partitions it computes: rerunning a day leaves one
copy, other days stay untouched, and a backfill stopped half way is simply
run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard import schemas
from pulseboard.operators import cube
from pulseboard.plans.schedule import resolve_as_of, yesterday
from pulseboard.sources.sinks import empty_stale_partitions, ensure_table, read_table, replace_partitions
from pulseboard.sources.storage import ensure_lineage_checkpoints, table_location
from pulseboard.sources.tables import read_feed_actions, read_message_actions

CUBE_TABLE = "daily_cube"
CUBE_ALL_TABLE = "daily_cube_all"


def run_user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube.user_daily(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir))


def run_user_daily_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube.user_daily_all(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir))


def store_cube(spark: SparkSession, rows: DataFrame, path: str, covered: Column) -> None:
    """Create the cube table if absent and replace the days that ``covered`` selects.

    A day of the cube is one row per dimension value, so each day is written
    by one task as one file instead of a file per task and day.  A covered day
    without rows is left empty.
    """
    ensure_lineage_checkpoints(spark)
    rows = rows.select(*schemas.DAILY_CUBE.fieldNames()).checkpoint()
    ensure_table(spark, path, schemas.DAILY_CUBE)
    replace_partitions(rows.repartition("event_date"), path)
    empty_stale_partitions(read_cube(spark, path).where(covered), rows, path)


def read_cube(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    cube_rows = read_table(spark, path, schemas.DAILY_CUBE)
    if day is not None:
        cube_rows = cube_rows.where(F.col("event_date") == F.lit(day))
    return cube_rows.select(*schemas.DAILY_CUBE.fieldNames())


def daily_cube_job(spark: SparkSession, source_dir: str, as_of=None, population: str = "senders",
                   target: str | None = None) -> DataFrame:
    """Compute yesterday's cube (relative to ``as_of``), store it and return the stored day."""
    day = yesterday(resolve_as_of(spark, as_of))
    feed, messages = read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir)
    table = CUBE_TABLE if population == "senders" else CUBE_ALL_TABLE
    path = target or table_location(spark, source_dir, table)
    store_cube(spark, cube.daily_cube(feed, messages, day, population), path, F.col("event_date") == F.lit(day))
    return read_cube(spark, path, day)


def backfill_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the cube of every day in the logs in one pass and return the whole table.

    Each day is computed from its own rows only, so one plan serves every
    day: the per-user aggregates and the slices are keyed by date.
    """
    feed, messages = read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir)
    path = target or table_location(spark, source_dir, CUBE_TABLE)
    first, last = (feed.select("time").unionByName(messages.select("time"))
                   .agg(F.to_date(F.min("time")), F.to_date(F.max("time"))).first())
    store_cube(spark, cube.cube_all_days(feed, messages), path, F.col("event_date").between(F.lit(first), F.lit(last)))
    return read_cube(spark, path)


def run_daily_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_cube_job(spark, source_dir)


def run_daily_cube_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_cube_job(spark, source_dir, population="all")


def run_daily_cube_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfill_job(spark, source_dir)
