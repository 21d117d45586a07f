"""Laws the jobs' results must obey on the sample logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.columns import action_of
from pulseboard.plans import activity
from pulseboard.sources.tables import read_feed_actions, read_message_actions
from tests.conftest import data_dir

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_retention_is_one_at_offset_zero(spark, dataset):
    ret = activity.run_retention_by_cohort(spark, data_dir(dataset))
    assert ret.where("day_offset = 0 AND retention <> 1.0").count() == 0
    assert ret.where("active_users > cohort_users").count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_sources_sum_to_unsplit_retention(spark, dataset):
    source = data_dir(dataset)
    split = (activity.run_retention_by_source(spark, source).groupBy("cohort_date", "day_offset")
             .agg(F.sum("cohort_users").alias("c"), F.sum("active_users").alias("a")))
    whole = activity.run_retention_by_cohort(spark, source).select(
        "cohort_date", "day_offset", F.col("cohort_users").alias("c"), F.col("active_users").alias("a"))
    assert sorted(split.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_week_users_between_max_and_sum_of_days(spark, dataset):
    au = activity.run_active_users(spark, data_dir(dataset))
    days = au.where("grain = 'day'").withColumn("week", F.trunc("period_start", "week"))
    per_week = days.groupBy("week").agg(F.max("users").alias("mx"), F.sum("users").alias("sm"))
    weeks = au.where("grain = 'week'").join(per_week, au.period_start == per_week.week)
    assert weeks.where("users < mx OR users > sm").count() == 0
    assert weeks.count() == au.where("grain = 'week'").count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_counts_add_up_to_log_totals(spark, dataset):
    source = data_dir(dataset)
    feed, messages = read_feed_actions(spark, source), read_message_actions(spark, source)
    totals = feed.agg(F.count_if(action_of() == "view").alias("v"), F.count_if(action_of() == "like").alias("l")).first()
    fud = activity.run_feed_user_daily(spark, source).agg(F.sum("views"), F.sum("likes")).first()
    assert tuple(fud) == (totals.v, totals.l)
    received = activity.run_messages_received_daily(spark, source).agg(F.sum("messages_received")).first()[0]
    assert received == messages.where("receiver_id IS NOT NULL").count()
    mud = activity.run_message_user_daily(spark, source)
    assert mud.groupBy("event_date", "user_id").agg(F.count_if(F.col("messages_received") > 0).alias("n")) \
        .where("n > 1").count() == 0
    sums = mud.agg(F.sum("messages_sent"), F.sum("messages_received")).first()
    assert tuple(sums) == (messages.count(), received)


@pytest.mark.parametrize("dataset", DATASETS)
def test_overlap_and_kpis_agree(spark, dataset):
    source = data_dir(dataset)
    overlap = activity.run_audience_overlap(spark, source)
    kpis = activity.run_daily_kpis(spark, source)
    joined = overlap.join(kpis, "date")
    assert joined.where("feed_only + both <> users").count() == 0
