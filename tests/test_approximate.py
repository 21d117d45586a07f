"""Sketched counts stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import activity
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_active_users_approx_within_five_percent(spark, dataset):
    source = data_dir(dataset)
    exact = activity.run_active_users(spark, source).withColumnRenamed("users", "exact")
    approx = activity.run_active_users_approx(spark, source)
    joined = exact.join(approx, ["grain", "period_start"], "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert r.users >= 1 and abs(r.users - r.exact) <= 0.05 * r.exact, r


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_messages_sent_approx_bounds(spark, dataset):
    source = data_dir(dataset)
    keys = ["event_date", "user_id", "gender", "age", "os"]
    exact = activity.run_messages_sent_daily(spark, source).withColumnRenamed("users_sent", "exact")
    approx = activity.run_messages_sent_approx(spark, source).drop("messages_sent")
    cond = [exact[k].eqNullSafe(approx[k]) for k in keys]
    joined = exact.join(approx, cond, "inner").select(exact["*"], approx["users_sent"]).collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert (r.users_sent == 0) == (r.exact == 0)
        assert r.users_sent <= r.messages_sent
        assert abs(r.users_sent - r.exact) <= max(0.05 * r.exact, 0.5), r


def test_sketch_and_exact_share_periods(spark):
    source = data_dir("sf0.001")
    periods = activity.run_active_users_approx(spark, source).select("grain", "period_start")
    assert periods.subtract(activity.run_active_users(spark, source).select("grain", "period_start")).count() == 0
    assert periods.where(F.col("grain") == "week").where(F.dayofweek("period_start") != 2).count() == 0
