"""Hand-sized cases for the experiment statistics, hashing and draws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.hashing import hash_bucket, poisson1_thresholds, uniform32
from pulseboard.operators import experiments as ex


def samples(spark, a, b, value="v"):
    rows = [("x", "a", float(v)) for v in a] + [("x", "b", float(v)) for v in b]
    return spark.createDataFrame(rows, f"k string, side string, {value} double")


def user_rows(spark, rows):
    return spark.createDataFrame(
        [(1, 1, "a", u, likes, views) for u, (likes, views) in enumerate(rows)],
        "experiment_id long, exp_group int, side string, user_id long, likes long, views long",
    ).withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def test_group_summary_and_smoothing(spark):
    users = user_rows(spark, [(1, 2), (1, 8)])
    s = ex.group_ctr_summary(users).first()
    assert s.mean_ctr == pytest.approx(0.3125) and s.global_ctr == pytest.approx(0.2)
    smoothed = sorted(r.smoothed_ctr for r in ex.smoothed_ctr(users).collect())
    assert smoothed == pytest.approx(sorted([2 / 7, 2 / 13]))
    raw = ex.smoothed_ctr(users, alpha=0.0).select("smoothed_ctr", "ctr").collect()
    assert all(r.smoothed_ctr == pytest.approx(r.ctr) for r in raw)


def test_zero_views_give_null_ctr(spark):
    users = user_rows(spark, [(1, 0)])
    assert users.first().ctr is None
    assert ex.smoothed_ctr(users).first().smoothed_ctr is None


def test_bucket_quantile_is_not_interpolated(spark):
    rows = spark.createDataFrame([(1, 1, "a", 0, v, 10) for v in range(1, 11)],
                                 "experiment_id long, exp_group int, side string, user_id long, likes long, views long")
    users = rows.withColumn("ctr", F.col("likes").cast("double")).withColumn("user_id", F.lit(0).cast("long"))
    r = ex.bucket_metrics(users).first()
    assert r.ctr_quantile == 10.0 and r.users == 10


def test_hash_buckets_check_values(spark):
    got = [r.b for r in spark.range(6).select(hash_bucket("id").alias("b")).orderBy("id").collect()]
    assert got == [22, 47, 12, 7, 19, 31]


def test_uniform_draw_check_value(spark):
    assert spark.range(1).select(uniform32(F.lit(7), F.lit(42), F.lit(0)).alias("x")).first().x == 523184919


def test_poisson_thresholds():
    th = poisson1_thresholds()
    assert len(th) == 12 and list(th) == sorted(th)
    assert th[0] == math.floor(math.exp(-1) * 2 ** 32)
    assert th[-1] < 2 ** 32


def test_poisson_weights_have_mean_one(spark):
    x = uniform32(F.lit(0), F.lit(1), F.col("id"), F.lit(0))
    from pulseboard.functions.hashing import poisson1_weight
    m = spark.range(20000).select(poisson1_weight(x).alias("w")).agg(F.avg("w"), F.variance("w")).first()
    assert m[0] == pytest.approx(1.0, abs=0.03) and m[1] == pytest.approx(1.0, abs=0.05)


def test_smoothing_with_group_weights_and_shared_prior(spark):
    rows = [(1, 1, "a", 1, 1, 2), (1, 1, "a", 2, 1, 8), (1, 2, "b", 3, 3, 4)]
    users = spark.createDataFrame(
        rows, "experiment_id long, exp_group int, side string, user_id long, likes long, views long")
    got = {r.user_id: r.smoothed_ctr
           for r in ex.smoothed_ctr(users, alpha={1: 100.0, 2: 5.0}, prior_group=1).collect()}
    assert got[1] == pytest.approx((1 + 100 * 0.2) / (2 + 100))
    assert got[3] == pytest.approx((3 + 5 * 0.2) / (4 + 5))
