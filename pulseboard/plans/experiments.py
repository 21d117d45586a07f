"""Experiment jobs: user CTR, group views, the tests and the per-experiment reports.

All experiments in the calendar are evaluated in one plan: every statistic
is keyed by experiment_id, so adding experiments adds rows, not jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import experiments as ex
from pulseboard.operators import histogram, resampling, significance
from pulseboard.sources.storage import ensure_lineage_checkpoints
from pulseboard.sources.tables import read_experiments, read_feed_actions

EXPERIMENT_KEY = ["experiment_id"]


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed_actions(spark, source_dir), read_experiments(spark, source_dir)


def experiment_users(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    feed, experiments = _inputs(spark, source_dir)
    return ex.user_ctr(feed, experiments), experiments


def calendar_size(experiments: DataFrame) -> int:
    """Number of experiments: the calendar is small, and this bound lets per-experiment
    tables be broadcast."""
    return experiments.count()


def per_experiment(experiments: DataFrame, results: DataFrame, columns: list[str],
                   counts: tuple[str, ...] = ("n_a", "n_b")) -> DataFrame:
    """One row per experiment in the calendar; experiments without data get zero counts."""
    out = experiments.select("experiment_id").join(results, "experiment_id", "left")
    return out.select("experiment_id", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in counts else F.col(c) for c in columns])


def run_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.assignments(read_feed_actions(spark, source_dir))


def run_split_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.split_conflicts(read_feed_actions(spark, source_dir))


def run_group_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.group_sizes(*_inputs(spark, source_dir))


def run_hash_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.hash_buckets(read_feed_actions(spark, source_dir))


def run_user_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    users, _ = experiment_users(spark, source_dir)
    return users.select("experiment_id", "exp_group", "user_id", "likes", "views", "ctr")


def run_group_ctr_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    users, _ = experiment_users(spark, source_dir)
    return ex.group_ctr_summary(users)


def run_ctr_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    users, experiments = experiment_users(spark, source_dir)
    return histogram.ctr_histogram(users, experiments, calendar_size(experiments))


def run_smoothed_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    users, _ = experiment_users(spark, source_dir)
    return ex.smoothed_ctr(users).select("experiment_id", "exp_group", "user_id", "likes", "views",
                                         "smoothed_ctr")


def run_bucket_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    users, experiments = experiment_users(spark, source_dir)
    per_bucket = ex.bucket_metrics(users, experiments_bound=calendar_size(experiments))
    return per_bucket.select("experiment_id", "exp_group", "bucket", "users", "bucket_ctr", "ctr_quantile")


def welch_user_ctr(users: DataFrame, experiments: DataFrame) -> DataFrame:
    return per_experiment(experiments, significance.welch_test(users, EXPERIMENT_KEY, "ctr"),
                          significance.WELCH_COLUMNS)


def mann_whitney_user_ctr(users: DataFrame, experiments: DataFrame, bound: int | None = None) -> DataFrame:
    bound = calendar_size(experiments) if bound is None else bound
    test = significance.mann_whitney(users, EXPERIMENT_KEY, "ctr", keys_bound=bound)
    return per_experiment(experiments, test,
                          significance.MANN_WHITNEY_COLUMNS)


def smoothed_welch(users: DataFrame, experiments: DataFrame, alpha: float = 5.0) -> DataFrame:
    smoothed = ex.smoothed_ctr(users, alpha)
    return per_experiment(experiments, significance.welch_test(smoothed, EXPERIMENT_KEY, "smoothed_ctr"),
                          significance.WELCH_COLUMNS)


def resampled_welch(users: DataFrame, experiments: DataFrame, n_draws: int = 10_000,
                    bound: int | None = None) -> DataFrame:
    bound = calendar_size(experiments) if bound is None else bound
    draws = resampling.resample_users(users, n_draws, experiments_bound=bound)
    return per_experiment(experiments, significance.welch_test(draws, EXPERIMENT_KEY, "ctr"),
                          significance.WELCH_COLUMNS)


def _per_bucket(users: DataFrame, experiments: DataFrame, n_buckets: int,
                per_bucket: DataFrame | None) -> DataFrame:
    if per_bucket is not None:
        return per_bucket
    return ex.bucket_metrics(users, n_buckets, experiments_bound=calendar_size(experiments))


def bucket_welch(users: DataFrame, experiments: DataFrame, n_buckets: int = 50,
                 per_bucket: DataFrame | None = None) -> DataFrame:
    per_bucket = _per_bucket(users, experiments, n_buckets, per_bucket)
    return per_experiment(experiments, significance.welch_test(per_bucket, EXPERIMENT_KEY, "bucket_ctr"),
                          significance.WELCH_COLUMNS)


def bucket_mann_whitney(users: DataFrame, experiments: DataFrame, n_buckets: int = 50,
                        per_bucket: DataFrame | None = None) -> DataFrame:
    per_bucket = _per_bucket(users, experiments, n_buckets, per_bucket)
    return per_experiment(experiments, significance.mann_whitney(per_bucket, EXPERIMENT_KEY, "bucket_ctr",
                                                                      values_bound=2 * n_buckets),
                          significance.MANN_WHITNEY_COLUMNS)


def quantile_mann_whitney(users: DataFrame, experiments: DataFrame, n_buckets: int = 50,
                          per_bucket: DataFrame | None = None) -> DataFrame:
    per_bucket = _per_bucket(users, experiments, n_buckets, per_bucket)
    return per_experiment(experiments, significance.mann_whitney(per_bucket, EXPERIMENT_KEY, "ctr_quantile",
                                                                      values_bound=2 * n_buckets),
                          significance.MANN_WHITNEY_COLUMNS)


def quantile_welch(users: DataFrame, experiments: DataFrame, n_buckets: int = 50,
                   per_bucket: DataFrame | None = None) -> DataFrame:
    per_bucket = _per_bucket(users, experiments, n_buckets, per_bucket)
    return per_experiment(experiments, significance.welch_test(per_bucket, EXPERIMENT_KEY, "ctr_quantile"),
                          significance.WELCH_COLUMNS)


def bootstrap_summary(users: DataFrame, experiments: DataFrame, n_bootstrap: int = 2000) -> DataFrame:
    diff = resampling.bootstrap_difference(resampling.poisson_bootstrap(users, n_bootstrap))
    return per_experiment(experiments, diff,
                          ["replicates", "mean_diff", "lower", "upper", "share_positive"], counts=("replicates",))


def run_welch_user_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch's t-test of user CTR between the two groups of every experiment."""
    users, experiments = experiment_users(spark, source_dir)
    return welch_user_ctr(users, experiments)


def run_mann_whitney_user_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mann-Whitney test of user CTR between the two groups of every experiment."""
    users, experiments = experiment_users(spark, source_dir)
    return mann_whitney_user_ctr(users, experiments)


def run_smoothed_welch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch's t-test of smoothed user CTR for every experiment."""
    users, experiments = experiment_users(spark, source_dir)
    return smoothed_welch(users, experiments)


def run_resampled_welch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch's t-test on 10,000 CTRs drawn with replacement per group."""
    users, experiments = experiment_users(spark, source_dir)
    return resampled_welch(users, experiments)


def run_bucket_welch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch's t-test on the pooled CTR of 50 hash buckets per group."""
    users, experiments = experiment_users(spark, source_dir)
    return bucket_welch(users, experiments)


def run_bucket_mann_whitney(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mann-Whitney test on the pooled CTR of 50 hash buckets per group."""
    users, experiments = experiment_users(spark, source_dir)
    return bucket_mann_whitney(users, experiments)


def run_quantile_mann_whitney(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mann-Whitney test on the 0.9 quantile of user CTR within 50 hash buckets."""
    users, experiments = experiment_users(spark, source_dir)
    return quantile_mann_whitney(users, experiments)


def run_bootstrap_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary of the Poisson-bootstrap CTR difference between the groups."""
    users, experiments = experiment_users(spark, source_dir)
    return bootstrap_summary(users, experiments)


def run_resample_users(spark: SparkSession, source_dir: str) -> DataFrame:
    users, experiments = experiment_users(spark, source_dir)
    return resampling.resample_users(users, experiments_bound=calendar_size(experiments)).drop("side")


def run_poisson_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    users, _ = experiment_users(spark, source_dir)
    return resampling.poisson_bootstrap(users).drop("side")


def _aa(experiments: DataFrame) -> DataFrame:
    return experiments.where(F.col("kind") == "aa")


def run_aa_subsamples(spark: SparkSession, source_dir: str) -> DataFrame:
    feed, experiments = _inputs(spark, source_dir)
    users = ex.user_ctr(feed, _aa(experiments))
    return resampling.aa_subsamples(users)


def run_aa_false_positive_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    feed, experiments = _inputs(spark, source_dir)
    aa = _aa(experiments)
    rate = resampling.false_positive_rate(resampling.aa_subsamples(ex.user_ctr(feed, aa)))
    return per_experiment(aa, rate, ["repeats", "significant", "share"], counts=("repeats", "significant"))


def run_bootstrap_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate CTRs of the Poisson bootstrap per group, on bins shared within each experiment."""
    users, experiments = experiment_users(spark, source_dir)
    reps = resampling.poisson_bootstrap(users)
    return histogram.histogram(reps, "ctr", EXPERIMENT_KEY, "exp_group",
                               keys_bound=calendar_size(experiments), count_name="replicates")


def run_bucket_ctr_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled CTR of the 50 hash buckets per group, on bins shared within each experiment."""
    users, experiments = experiment_users(spark, source_dir)
    per_bucket = _per_bucket(users, experiments, 50, None)
    return histogram.histogram(per_bucket, "bucket_ctr", EXPERIMENT_KEY, "exp_group",
                               keys_bound=calendar_size(experiments), count_name="buckets")


def run_bootstrap_difference_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the groups' replicate CTRs of the Poisson bootstrap, in bins per experiment."""
    users, experiments = experiment_users(spark, source_dir)
    differences = resampling.replicate_differences(resampling.poisson_bootstrap(users)).withColumn("pair", F.lit("a - b"))
    return histogram.histogram(differences, "diff", EXPERIMENT_KEY, "pair", keys_bound=calendar_size(experiments),
                               count_name="replicates").drop("pair")


def run_ab_distribution_plots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smoothed, resampled and bucket-quantile CTR of both groups, on bins shared within each experiment and plot."""
    ensure_lineage_checkpoints(spark)
    users, experiments = experiment_users(spark, source_dir)
    users, bound = users.checkpoint(), calendar_size(experiments)
    plots = {"smoothed": (ex.smoothed_ctr(users), "smoothed_ctr"),
             "resampled": (resampling.resample_users(users, experiments_bound=bound), "ctr"),
             "quantile": (ex.bucket_metrics(users, experiments_bound=bound), "ctr_quantile")}
    values = reduce(DataFrame.unionByName, (
        rows.select("experiment_id", F.lit(plot).alias("plot"), "exp_group", F.col(value).alias("ctr"))
        for plot, (rows, value) in plots.items()))
    groups = experiments.select("experiment_id", F.explode(F.array_distinct(F.array("group_a", "group_b"))).alias("exp_group"))
    return histogram.histogram(values, "ctr", ["experiment_id", "plot"], "exp_group",
                               groups.withColumn("plot", F.explode(F.array(*map(F.lit, plots)))),
                               keys_bound=bound * len(plots), count_name="n_values")


def run_split_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does the experiment split ignore who the users are?"""
    return ex.split_balance(*_inputs(spark, source_dir))
