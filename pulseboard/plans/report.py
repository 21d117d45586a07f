"""The daily feed report: KPI trend, headline KPIs and the message for the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.text import report_text
from pulseboard.operators import activity
from pulseboard.functions.columns import wall_clock_literal
from pulseboard.plans.schedule import resolve_as_of, yesterday
from pulseboard.sources.sinks import write_outbox
from pulseboard.sources.storage import table_location
from pulseboard.sources.tables import read_feed_actions

OUTBOX_TABLE = "outbox"


def report_message(feed: DataFrame, day) -> DataFrame:
    """Headline KPIs of ``day`` with the report text."""
    kpis = activity.day_kpis(feed, day)
    return kpis.withColumn("text", report_text(F.col("report_date"), F.col("dau"), F.col("views"),
                                               F.col("likes"), F.col("ctr")))


def trend_series(trend: DataFrame) -> DataFrame:
    """The KPI trend as four chart series ``(metric, date, value)``: ctr, likes, views, users."""
    wide = trend.select("date", *[F.col(c).cast("double").alias(c) for c in ("ctr", "likes", "views", "users")])
    return wide.unpivot(["date"], ["ctr", "likes", "views", "users"], "metric", "value").select(
        "metric", "date", "value")


def daily_report_job(spark: SparkSession, source_dir: str, as_of=None,
                     outbox: str | None = None) -> DataFrame:
    """Write the report message to the outbox and return the eight-date KPI trend.

    The outbox row is keyed by kind 'report' and the report date; a rerun
    for the same run time replaces it.
    """
    run_at = resolve_as_of(spark, as_of)
    day = yesterday(run_at)
    feed = read_feed_actions(spark, source_dir)
    message = report_message(feed, day).select(
        F.lit("report").alias("kind"), F.date_format("report_date", "yyyy-MM-dd").alias("key"),
        wall_clock_literal(run_at).alias("ts"), F.col("text"))
    write_outbox(message, outbox or table_location(spark, source_dir, OUTBOX_TABLE))
    return activity.kpi_trend(feed, day)


def run_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_report_job(spark, source_dir)


def run_report_message(spark: SparkSession, source_dir: str) -> DataFrame:
    day = yesterday(resolve_as_of(spark, None))
    return report_message(read_feed_actions(spark, source_dir), day)
