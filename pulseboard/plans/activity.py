"""Jobs over the feed and messenger logs: activity, KPIs, retention, audience tables, buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import activity, audience, buckets, messages, retention, return_forecast, sessions
from pulseboard.sources.tables import read_feed_actions, read_message_actions


def run_feed_user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.feed_user_daily(read_feed_actions(spark, source_dir))


def run_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_kpis(read_feed_actions(spark, source_dir))


def run_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.active_users(read_feed_actions(spark, source_dir))


def run_active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.active_users_approx(read_feed_actions(spark, source_dir))


def run_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_activity(read_feed_actions(spark, source_dir))


def run_user_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_cohorts(read_feed_actions(spark, source_dir))


def run_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.retention(read_feed_actions(spark, source_dir))


def run_retention_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.retention(read_feed_actions(spark, source_dir), by_source=True)


def run_feed_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return buckets.feed_buckets(read_feed_actions(spark, source_dir))


def run_message_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return buckets.message_buckets(read_message_actions(spark, source_dir))


def run_messages_sent_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.messages_sent_daily(read_message_actions(spark, source_dir))


def run_messages_sent_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.messages_sent_daily(read_message_actions(spark, source_dir), approx=True)


def run_messages_received_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.messages_received_daily(read_message_actions(spark, source_dir))


def run_message_user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.message_user_daily(read_message_actions(spark, source_dir))


def run_audience_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.audience_flow(read_feed_actions(spark, source_dir))


def run_top_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.top_posts(read_feed_actions(spark, source_dir))


def run_messenger_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.messenger_kpis(read_message_actions(spark, source_dir))


def run_stickiness(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.stickiness(read_feed_actions(spark, source_dir))


def run_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.audience_overlap(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir))


def run_weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    out = retention.retention(read_feed_actions(spark, source_dir), grain="week")
    return out.withColumnRenamed("cohort_date", "cohort_week").withColumnRenamed("day_offset", "week_offset")


def run_ctr_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.ctr_by_source(read_feed_actions(spark, source_dir))


def run_retention_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do users from ads and from organic channels come back equally often?"""
    return retention.compare_retention(read_feed_actions(spark, source_dir))


def run_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits to the app across feed and messenger."""
    return sessions.user_sessions(read_feed_actions(spark, source_dir), read_message_actions(spark, source_dir))


def run_return_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of each user to come back within a week."""
    return return_forecast.forecast_returns(read_feed_actions(spark, source_dir))
