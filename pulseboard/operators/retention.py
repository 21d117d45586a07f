"""Cohort retention: the share of a first-seen-day cohort active again k days later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import event_date, ratio
from pulseboard.operators.activity import first_source
from pulseboard.operators.significance import two_proportions


def retention(feed: DataFrame, by_source: bool = False, grain: str = "day") -> DataFrame:
    """Day-k (or week-k) retention per cohort, optionally split by acquisition source.

    With ``grain='week'`` days become Monday weeks: the cohort is the first
    active week and the offset counts weeks.

    A user's cohort is the first day with any feed row; with ``by_source`` the
    source is that of their earliest row carrying one ('unknown' if none).
    Every offset from 0 to the log's last day is reported, also when nobody
    returned.

    The plan reduces the log to distinct user-days (one shuffle, combined map
    side), finds each user's cohort with a window over the user's days (one
    shuffle keyed by user, at most one row per day of history), and counts
    returning users per cohort and offset.
    """
    if grain == "day":
        period, step = event_date("time"), 1
    elif grain == "week":
        period, step = F.trunc(event_date("time"), "week"), 7
    else:
        raise ValueError(f"grain must be 'day' or 'week', not {grain!r}")
    user_days = (feed.groupBy("user_id", period.alias("d"))
                 .agg(first_source().alias("day_source")))
    by_user = Window.partitionBy("user_id")
    first_day_source = F.min(F.when(F.col("day_source").isNotNull(),
                                    F.struct(F.col("d"), F.col("day_source"))))
    tagged = (user_days
              .withColumn("cohort_date", F.min("d").over(by_user))
              .withColumn("source", F.coalesce(first_day_source.over(by_user).getField("day_source"),
                                               F.lit("unknown")))
              .withColumn("day_offset", (F.datediff("d", "cohort_date") / step).cast("int")))
    keys = ["source", "cohort_date"] if by_source else ["cohort_date"]
    active = tagged.groupBy(*keys, "day_offset").agg(F.count("*").alias("active_users"))
    cohorts = (tagged.where(F.col("day_offset") == 0)
               .groupBy(*keys).agg(F.count("*").alias("cohort_users")))
    last_day = feed.select(F.max(period)).scalar()
    grid = cohorts.withColumn(
        "day_offset", F.explode(F.sequence(F.lit(0), (F.datediff(last_day, F.col("cohort_date")) / step).cast("int"))))
    return (grid.join(active, [*keys, "day_offset"], "left")
            .select(*keys, F.col("day_offset").cast("int").alias("day_offset"), "cohort_users",
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))
            .withColumn("retention", ratio("active_users", "cohort_users")))


def compare_retention(feed: DataFrame, one: str = "ads", other: str = "organic") -> DataFrame:
    """Day-k retention of two acquisition sources over all cohorts, and whether it differs.

    A user counts for an offset once the log reaches that many days past
    their first one.  Columns are named after the sources; ``p_value`` is that
    of the two-proportion z-test.
    """
    cohorts = retention(feed, by_source=True).where(F.col("source").isin(one, other))

    def total(source: str, column: str) -> F.Column:
        return F.sum(F.when(F.col("source") == source, F.col(column)).otherwise(0))

    sides = [(source, f"{source}_users", f"{source}_active", f"{source}_retention") for source in (one, other)]
    totals = cohorts.groupBy("day_offset").agg(*(
        total(source, column).alias(name) for source, users, active, _ in sides
        for column, name in (("cohort_users", users), ("active_users", active))))
    (_, users_a, active_a, share_a), (_, users_b, active_b, share_b) = sides
    return (totals.withColumn(share_a, ratio(active_a, users_a)).withColumn(share_b, ratio(active_b, users_b))
            .withColumn("difference", F.col(share_a) - F.col(share_b))
            .withColumn("p_value", two_proportions(active_a, users_a, active_b, users_b)))
