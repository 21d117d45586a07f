"""The interquartile anomaly rule on hand-sized series."""

from __future__ import annotations

import datetime as dt

import pytest

from pulseboard.operators import anomaly

START = dt.datetime(2025, 9, 1, 0, 0)


def series(spark, values, metric="m"):
    rows = [(metric, START + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")


def by_ts(df):
    return [r for r in df.orderBy("ts").collect()]


def test_quartiles_need_five_previous_rows(spark):
    rows = by_ts(anomaly.rolling_quartiles(series(spark, [10, 12, 11, 13, 12, 14, 11, 40])))
    assert [r.q25 for r in rows[:5]] == [None] * 5
    assert (rows[5].q25, rows[5].q75) == (11, 12)
    assert (rows[6].q25, rows[6].q75) == (12, 13)
    assert (rows[7].q25, rows[7].q75) == (11, 13)


def test_centered_and_trailing_bands(spark):
    s = series(spark, [10, 12, 11, 13, 12, 14, 11, 40])
    centered = by_ts(anomaly.anomaly_bands(s, smoothing="centered"))
    assert [(r.low, r.up) for r in centered[3:]] == [(7, 16), (7.5, 16.5), (6, 18), (6, 18), (6, 18)]
    assert centered[2].low is None
    trailing = by_ts(anomaly.anomaly_bands(s, smoothing="trailing"))
    assert [(r.low, r.up) for r in trailing[5:]] == [(7, 16), (7.5, 16.5), (6, 18)]
    assert trailing[4].low is None


def test_verdicts_and_change(spark):
    rows = by_ts(anomaly.detect_anomalies(series(spark, [10, 12, 11, 13, 12, 14, 11, 40])))
    assert [r.is_alert for r in rows] == [0] * 7 + [1]
    assert rows[-1].change == pytest.approx(29 / 11)
    assert rows[0].change is None


def test_band_edge_is_not_an_alert(spark):
    rows = by_ts(anomaly.detect_anomalies(series(spark, [10, 12, 11, 13, 12, 14, 11, 18])))
    assert rows[-1].up == 18 and rows[-1].is_alert == 0


def test_flat_history_alerts_on_any_change(spark):
    rows = by_ts(anomaly.detect_anomalies(series(spark, [5, 5, 5, 5, 5, 5, 5, 6])))
    assert rows[-1].is_alert == 1 and rows[-2].is_alert == 0


def test_short_and_zero_series(spark):
    one = by_ts(anomaly.detect_anomalies(series(spark, [3])))
    assert one[0].is_alert == 0 and one[0].low is None
    zeros = by_ts(anomaly.detect_anomalies(series(spark, [0, 0, 4])))
    assert zeros[1].change is None and zeros[2].change is None


def test_fill_gaps_adds_zero_buckets(spark):
    rows = [(START, 3), (START + dt.timedelta(minutes=45), 1)]
    buckets = spark.createDataFrame(rows, "ts timestamp_ntz, views long")
    filled = by_ts(anomaly.fill_gaps(buckets, ["views"]))
    assert [r.views for r in filled] == [3, 0, 0, 1]


def test_metrics_are_scored_separately(spark):
    s = series(spark, [10, 12, 11, 13, 12, 14, 11, 40]).unionByName(series(spark, [1, 1, 1], "other"))
    verdicts = anomaly.detect_anomalies(s)
    assert verdicts.where("metric = 'other' AND is_alert = 1").count() == 0
    assert verdicts.where("metric = 'm' AND is_alert = 1").count() == 1
