"""Forecasts of returning users: hand-sized logs, and accuracy on the sample logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard import schemas
from pulseboard.operators.return_forecast import forecast_returns, user_days
from pulseboard.sources.tables import read_feed_actions
from tests.conftest import data_dir

LAST = dt.datetime(2025, 3, 30, 12)


def log(spark, visits):
    """Feed rows of ``(user_id, days before the last date)``."""
    return spark.createDataFrame([(user, None, None, LAST - dt.timedelta(days=ago), *[None] * 7) for user, ago in visits],
                                 schemas.FEED_ACTIONS)


def test_days_before_and_after_the_forecast(spark):
    rows = log(spark, [(1, 0), (1, 7), (1, 9), (1, 9), (2, 6), (3, 8), (4, 7 + 100)])
    got = {r.user_id: (r.days, r.first, r.returned) for r in user_days(rows).collect()}
    assert got == {1: (0b101, 2, True), 3: (0b10, 1, False), 4: (0, 100, False)}


def test_short_and_empty_logs(spark):
    assert [tuple(r) for r in forecast_returns(log(spark, [(1, 7), (2, 0)])).collect()] == [(1, False, 0.5)]
    assert forecast_returns(log(spark, [])).count() == 0


def test_later_rows_and_repeats_leave_scores_alone(spark):
    visits = [(user, ago) for user in range(40) for ago in range(7, 36) if (ago * (user % 5 + 1)) % 7 < 3]
    one = forecast_returns(log(spark, [*visits, (99, 0)])).collect()
    other = forecast_returns(log(spark, [*visits, *visits, (99, 0), *[(user, 3) for user in range(20)]])).collect()
    scores = {r.user_id: r.score for r in one}
    assert {r.user_id: r.score for r in other} == pytest.approx(scores, abs=1e-6)
    assert not any(r.returned for r in one) and {r.user_id for r in other if r.returned} == set(range(20)) & set(scores)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_overall_share(spark, size):
    out = forecast_returns(read_feed_actions(spark, data_dir(size)))
    came = F.col("returned").cast("int")
    error, share, least, most = out.agg(F.avg((F.col("score") - came) ** 2), F.avg(came), F.min("score"),
                                        F.max("score")).first()
    assert error <= share * (1 - share) / 2 and 0 <= least <= most <= 1
