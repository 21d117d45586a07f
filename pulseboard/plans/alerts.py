"""Quarter-hour anomaly checks of five feed and messenger metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import anomaly, attribution, buckets
from pulseboard.functions.columns import wall_clock_literal
from pulseboard.plans.schedule import resolve_as_of
from pulseboard.sources.sinks import write_outbox
from pulseboard.sources.storage import ensure_lineage_checkpoints, table_location
from pulseboard.sources.tables import read_feed_actions, read_message_actions

OUTBOX_TABLE = "outbox"
VERDICT_COLUMNS = ["metric", "ts", "value", "low", "up", "is_alert", "change"]


def metric_series(feed: DataFrame, messages: DataFrame, fill: bool = False) -> DataFrame:
    """The five metric series ``(metric, ts, value)``, optionally with empty buckets as 0."""
    fb = buckets.feed_buckets(feed)
    mb = buckets.message_buckets(messages)
    if fill:
        fb = anomaly.fill_gaps(fb, buckets.FEED_METRICS)
        mb = anomaly.fill_gaps(mb, buckets.MESSAGE_METRICS)
    return anomaly.to_series(fb, buckets.FEED_METRICS).unionByName(
        anomaly.to_series(mb, buckets.MESSAGE_METRICS))


def backtest(feed: DataFrame, messages: DataFrame, fill: bool = False) -> DataFrame:
    """The verdict every bucket would have had when it closed."""
    return anomaly.detect_anomalies(metric_series(feed, messages, fill)).select(*VERDICT_COLUMNS)


def centered_bands(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Chart data: values with quartiles and the centred band."""
    return (anomaly.anomaly_bands(metric_series(feed, messages), smoothing="centered")
            .select("metric", "ts", "value", "q25", "q75", "low", "up"))


def current_verdicts(feed: DataFrame, messages: DataFrame, as_of, emit: str = "anomalies") -> DataFrame:
    """Each metric's verdict on the last closed bucket, from yesterday 00:00 to ``as_of``.

    ``message`` is set on alerting metrics, or on every metric with
    ``emit='all'`` (a status digest).
    """
    series = metric_series(buckets.closed_buckets(feed, as_of), buckets.closed_buckets(messages, as_of))
    verdicts = anomaly.detect_anomalies(series)
    return (anomaly.with_alert_message(anomaly.latest(verdicts), every_row=(emit == "all"))
            .select(*VERDICT_COLUMNS, "message"))


def metric_alerts_job(spark: SparkSession, source_dir: str, as_of=None,
                      outbox: str | None = None, emit: str = "anomalies") -> DataFrame:
    """Score the last closed bucket of each metric and queue a message per alert.

    With ``emit='all'`` every metric's message is queued, alerting or not.
    Outbox rows are keyed by kind 'alert', the metric and the run time, so a
    rerun for the same ``as_of`` replaces rather than repeats them, and
    withdraws those that no longer hold.
    """
    if emit not in ("anomalies", "all"):
        raise ValueError(f"emit must be 'anomalies' or 'all', not {emit!r}")
    run_at = resolve_as_of(spark, as_of)
    feed, messages = read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir)
    ensure_lineage_checkpoints(spark)
    verdicts = current_verdicts(feed, messages, run_at, emit).checkpoint()  # a row for each metric
    alerts = verdicts.where(F.col("message").isNotNull()).select(
        F.lit("alert").alias("kind"), F.col("metric").alias("key"),
        wall_clock_literal(run_at).alias("ts"), F.col("message").alias("text"))
    write_outbox(alerts, outbox or table_location(spark, source_dir, OUTBOX_TABLE), run=("alert", run_at))
    return verdicts


def run_metric_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_alerts_job(spark, source_dir)


def run_alert_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir))


def run_alert_backtest_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir), fill=True)


def run_anomaly_bands_centered(spark: SparkSession, source_dir: str) -> DataFrame:
    return centered_bands(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir))


def run_alert_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genders, ages and operating systems behind every past alert on views, likes or messages."""
    ensure_lineage_checkpoints(spark)
    counts = attribution.profile_buckets(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir))
    return attribution.alert_breakdown(counts.checkpoint())
