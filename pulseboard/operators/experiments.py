"""Experiment units: the calendar join, per-user CTR and the group-level views of it.

Every experiment statistic starts from one table of user rows
``(experiment_id, exp_group, side, user_id, likes, views, ctr)``: feed rows of
the experiment's two groups inside its dates, aggregated per user.  A user
seen in both groups has a row in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import count_likes, count_views, event_date, ratio
from pulseboard.functions.hashing import hash_bucket
from pulseboard.functions.stats import chi_square_tail
from pulseboard.operators.activity import first_source
from pulseboard.operators.ranking import order_statistics
from pulseboard.operators.sizing import broadcast_if_small

# Largest experiment calendar (experiments x groups x days, about 40 bytes a
# row) shipped to every executor for a map-side join; past this the join
# shuffles instead.
CALENDAR_BROADCAST_ROWS = 1_000_000


def experiment_calendar(experiments: DataFrame, with_groups: bool = True) -> DataFrame:
    """One row per experiment, day (and compared group with its side)."""
    days = experiments.select(
        "experiment_id", "group_a", "group_b",
        F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    if not with_groups:
        return days.select("experiment_id", "event_date")
    sides = F.array(F.struct(F.lit("a").alias("side"), F.col("group_a").alias("exp_group")),
                    F.struct(F.lit("b").alias("side"), F.col("group_b").alias("exp_group")))
    # A group named twice is counted once, as side a.
    return (days.select("experiment_id", "event_date", "group_a", "group_b", F.inline(sides))
            .where((F.col("side") == "a") | (F.col("group_b") != F.col("group_a")))
            .select("experiment_id", "event_date", "side", "exp_group"))


def _in_span(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Keep feed rows inside the calendar's overall span, as a range the scan can push down."""
    span = experiments.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return feed.where(F.lit(False))
    lo = F.lit(span["lo"]).cast("timestamp_ntz")
    hi = F.date_add(F.lit(span["hi"]), 1).cast("timestamp_ntz")
    return feed.where((F.col("time") >= lo) & (F.col("time") < hi))


def experiment_rows(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Feed rows tagged with each experiment (and side) whose groups and dates they fall in.

    The calendar is small (experiments x 2 groups x days) and joined map side,
    so the feed is never shuffled for the join; overlapping experiments give
    a row in each.
    """
    cal = broadcast_if_small(experiment_calendar(experiments), CALENDAR_BROADCAST_ROWS)
    rows = _in_span(feed, experiments).withColumn("event_date", event_date("time"))
    return rows.join(cal, ["exp_group", "event_date"], "inner")


def user_ctr(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Likes, views and CTR per experiment, group and user (NULL CTR at 0 views)."""
    return (experiment_rows(feed, experiments)
            .groupBy("experiment_id", "exp_group", "side", "user_id")
            .agg(count_likes().alias("likes"), count_views().alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def assignments(feed: DataFrame) -> DataFrame:
    """Distinct (user_id, exp_group) pairs over the whole log."""
    return feed.where(F.col("exp_group").isNotNull()).select("user_id", "exp_group").distinct()


def split_conflicts(feed: DataFrame) -> DataFrame:
    """Users seen in two or more experiment groups, their groups and their row count.

    Rows are first counted per (user, group), so the per-user step gathers at
    most one row per group, however active the user.
    """
    pairs = (feed.where(F.col("exp_group").isNotNull())
             .groupBy("user_id", "exp_group").agg(F.count("*").alias("n")))
    return (pairs.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("exp_group")).alias("groups"),
                 F.sum("n").alias("n_rows"))
            .where(F.size("groups") >= 2))


def group_sizes(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Distinct users of each compared group and of the whole period, per experiment."""
    in_groups = (experiment_rows(feed, experiments)
                 .groupBy("experiment_id", "exp_group").agg(F.count_distinct("user_id").alias("users")))
    cal = broadcast_if_small(experiment_calendar(experiments, with_groups=False), CALENDAR_BROADCAST_ROWS)
    period = (_in_span(feed, experiments).withColumn("event_date", event_date("time"))
              .join(cal, "event_date").groupBy("experiment_id")
              .agg(F.count_distinct("user_id").alias("period_users")))
    compared = experiments.select("experiment_id", F.explode(F.array_distinct(
        F.array("group_a", "group_b"))).alias("exp_group"))
    return (compared.join(in_groups, ["experiment_id", "exp_group"], "left")
            .join(period, "experiment_id", "left")
            .select("experiment_id", "exp_group",
                    F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                    F.coalesce("period_users", F.lit(0)).cast("long").alias("period_users")))


def group_ctr_summary(users: DataFrame) -> DataFrame:
    """Users, total likes and views, mean user CTR and pooled CTR per experiment and group."""
    return (users.groupBy("experiment_id", "exp_group")
            .agg(F.count("*").alias("users"), F.sum("likes").cast("long").alias("likes"),
                 F.sum("views").cast("long").alias("views"), F.avg("ctr").alias("mean_ctr"))
            .withColumn("global_ctr", ratio("likes", "views")))


def smoothed_ctr(users: DataFrame, alpha: float | dict[int, float] = 5.0,
                 prior_group: int | None = None) -> DataFrame:
    """CTR shrunk toward a pooled CTR G: (likes + alpha G) / (views + alpha).

    Users with few views move most; a user with no views gets G.  The
    per-group table has one row per experiment and group, so its size is
    that of the (checked) calendar and it is broadcast.  By default
    G is the user's own group's pooled CTR and one ``alpha`` serves all
    groups; ``alpha`` may also map exp_group to its own weight, and
    ``prior_group`` makes that group's pooled CTR the prior of every group of
    the experiment.  G comes from a per-group aggregate (one row per
    experiment and group) joined back.
    """
    pooled = (users.groupBy("experiment_id", "exp_group")
              .agg(ratio(F.sum("likes"), F.sum("views")).alias("group_ctr")))
    if prior_group is None:
        with_prior = users.join(F.broadcast(pooled), ["experiment_id", "exp_group"])
    else:
        prior = pooled.where(F.col("exp_group") == prior_group).select("experiment_id", "group_ctr")
        with_prior = users.join(F.broadcast(prior), "experiment_id", "left")
    if isinstance(alpha, dict):
        weight = F.lit(None).cast("double")
        for group, value in alpha.items():
            weight = F.when(F.col("exp_group") == group, F.lit(float(value))).otherwise(weight)
    else:
        weight = F.lit(float(alpha))
    return with_prior.withColumn(
        "smoothed_ctr", (F.col("likes") + weight * F.col("group_ctr")) / (F.col("views") + weight))


def hash_buckets(feed: DataFrame, n: int = 50) -> DataFrame:
    """Bucket 0..n-1 of every distinct feed user, from the user id alone."""
    return feed.select("user_id").distinct().withColumn("bucket", hash_bucket("user_id", n))


def bucket_metrics(users: DataFrame, n: int = 50, level: float = 0.9,
                   experiments_bound: int | None = None) -> DataFrame:
    """Per experiment, group and hash bucket: users, pooled CTR and the exact ``level`` quantile.

    The quantile is the sorted user CTR at 0-based index min(floor(level m), m - 1),
    without interpolation, over the bucket's m non-NULL CTRs.
    ``experiments_bound`` bounds the number of experiments in ``users``.
    """
    keys = ["experiment_id", "exp_group", "side", "bucket"]
    tagged = users.withColumn("bucket", hash_bucket("user_id", n))
    per_bucket = (tagged.groupBy(*keys)
                  .agg(F.count("*").alias("users"), ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr"),
                       F.count("ctr").alias("m")))
    wanted = per_bucket.where(F.col("m") > 0).select(
        *keys, F.least(F.floor(F.lit(level) * F.col("m")), F.col("m") - 1).cast("long").alias("idx"))
    bound = None if experiments_bound is None else experiments_bound * 2 * n
    quant = order_statistics(tagged, keys, "ctr", wanted, keys_bound=bound).select(*keys, F.col("value_at").alias("ctr_quantile"))
    return per_bucket.join(quant, keys, "left").drop("m")


ATTRIBUTES = ["gender", "age", "os", "source"]


def split_balance(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Chi-square tests of the size and the make-up of every experiment's two groups.

    ``size`` tests that both groups have as many users; each attribute, that
    its values are shared out alike.  A user's value is that of the earliest
    row with one.  Users are reduced to counts by value before anything is compared.
    """
    users = (experiment_rows(feed, experiments).groupBy("experiment_id", "side", "user_id")
             .agg(*(first_source(name).cast("string").alias(name) for name in ATTRIBUTES)))
    taken = users.withColumn("size", F.lit("")).unpivot(
        ["experiment_id", "side"], ["size", *ATTRIBUTES], "attribute", "value").where(F.col("value").isNotNull())
    keys = ["experiment_id", "attribute"]
    values = taken.groupBy(*keys, "value").agg(F.count_if(F.col("side") == "a").alias("a"),
                                               F.count_if(F.col("side") == "b").alias("b"))
    # sum (o - e)^2 / e over both groups and all values = n (sum a^2 / t / n_a + sum b^2 / t / n_b - 1), t = a + b.
    squares = {side: F.sum(F.col(side) * F.col(side) / (F.col("a") + F.col("b"))) for side in "ab"}
    totals = values.groupBy(*keys).agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.count("*").alias("values"),
        squares["a"].alias("square_a"), squares["b"].alias("square_b"))
    rows = experiments.select("experiment_id", F.explode(F.array(*map(F.lit, ["size", *ATTRIBUTES]))).alias("attribute"))
    n_a, n_b = (F.coalesce(name, F.lit(0)) for name in ("n_a", "n_b"))
    is_size, n = F.col("attribute") == "size", F.col("n_a") + F.col("n_b")
    spread = F.greatest(n * (F.col("square_a") / F.col("n_a") + F.col("square_b") / F.col("n_b") - 1), F.lit(0.0))
    uneven = (F.col("n_a") - F.col("n_b")) * (F.col("n_a") - F.col("n_b")) / n
    compared = (F.col("values") > 1) & (F.col("n_a") > 0) & (F.col("n_b") > 0)
    return (rows.join(totals, keys, "left")
            .withColumn("statistic", F.when(is_size, uneven).otherwise(F.when(compared, spread)))
            .withColumn("df", F.when(is_size & (n > 0), 1).otherwise(F.col("values") - 1).cast("int"))
            .select(*keys, n_a.alias("n_a"), n_b.alias("n_b"), "statistic", "df",
                    chi_square_tail(F.col("statistic"), F.col("df")).alias("p_value")))
