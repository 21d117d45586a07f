"""Feed activity metrics: per-user-day counters, daily KPIs, active users, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import count_likes, count_views, event_date, ratio

PROFILE = ["gender", "age", "os"]


def feed_user_daily(feed: DataFrame) -> DataFrame:
    """Views and likes per (event_date, user_id, gender, age, os).

    NULL profile values form their own groups, and rows whose action is
    neither a view nor a like still make their group appear with zero counts.
    The aggregation is partial on the map side, so a user with a huge share of
    the rows (an automated viewer) is combined before the shuffle.
    """
    return (feed.groupBy(event_date("time").alias("event_date"), "user_id", *PROFILE)
            .agg(count_views().alias("views"), count_likes().alias("likes")))


def daily_kpis(feed: DataFrame) -> DataFrame:
    """Active users, views, likes and the ratio-of-totals CTR for every date in the log."""
    return (feed.groupBy(event_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("users"),
                 count_views().alias("views"), count_likes().alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


def _day_range(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Rows whose time falls on first_day..last_day, as a range on the raw
    timestamp so the Parquet scan can skip row groups."""
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    stop = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    return feed.where((F.col("time") >= start) & (F.col("time") < stop))


def kpi_trend(feed: DataFrame, day, days_back: int = 7) -> DataFrame:
    """Likes, views, users and CTR for each date from ``day - days_back`` to ``day``.

    With the default that is eight dates, as the daily report has always shown.
    Dates without feed rows have no row.
    """
    first = F.date_sub(F.lit(day).cast("date"), days_back)
    rows = _day_range(feed, first, day)
    return daily_kpis(rows).select("date", "likes", "views", "users", "ctr")


def day_kpis(feed: DataFrame, day) -> DataFrame:
    """One row of headline KPIs for ``day``: dau, views, likes and ctr.

    A global aggregate, so the row exists even when the day is empty.
    """
    rows = _day_range(feed, day, day)
    return (rows.agg(F.count_distinct("user_id").alias("dau"),
                     count_views().alias("views"), count_likes().alias("likes"))
            .withColumn("ctr", ratio("likes", "views"))
            .select(F.lit(day).cast("date").alias("report_date"), "dau", "views", "likes", "ctr"))


def periods(date_col) -> F.Column:
    return F.array(
        F.struct(F.lit("day").alias("grain"), date_col.alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.trunc(date_col, "week").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(date_col, "month").alias("period_start")),
    )


def active_users(feed: DataFrame) -> DataFrame:
    """Exact DAU, WAU (Monday weeks) and MAU for every period holding a feed row.

    Rows are first reduced to distinct user-days, which is what the three
    grains share, and only then fanned out to the three periods.
    """
    user_days = feed.select("user_id", event_date("time").alias("d")).distinct()
    return (user_days.select("user_id", F.inline(periods(F.col("d"))))
            .groupBy("grain", "period_start")
            .agg(F.count_distinct("user_id").alias("users")))


def active_users_approx(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """DAU, WAU and MAU estimated with HyperLogLog sketches.

    One sketch is built per day in a single pass with partial aggregation, and
    weeks and months are unions of day sketches, so no distinct user list is
    ever shuffled.  With ``lg_config_k`` 14 the relative error is under 1%.
    """
    days = (feed.groupBy(event_date("time").alias("d"))
            .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")))
    return (days.select("sketch", F.inline(periods(F.col("d"))))
            .groupBy("grain", "period_start")
            .agg(F.hll_union_agg("sketch", True).alias("sketch"))
            .select("grain", "period_start",
                    F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)).cast("long").alias("users")))


def user_activity(feed: DataFrame) -> DataFrame:
    """Lifetime likes, views, active days, first and last action time and CTR per user."""
    return (feed.groupBy("user_id")
            .agg(count_likes().alias("likes"), count_views().alias("views"),
                 F.count_distinct(event_date("time")).cast("int").alias("active_days"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            .withColumn("ctr", ratio("likes", "views")))


def first_source(source: str = "source", time: str = "time") -> F.Column:
    """Source of the earliest row with a source; on a tie in time the smallest wins."""
    return F.min(F.when(F.col(source).isNotNull(), F.struct(F.col(time), F.col(source)))).getField(source)


def user_cohorts(feed: DataFrame) -> DataFrame:
    """Per user: first and last day seen, acquisition source and active days."""
    return (feed.groupBy("user_id")
            .agg(F.to_date(F.min("time")).alias("cohort_date"),
                 F.to_date(F.max("time")).alias("last_date"),
                 F.coalesce(first_source(), F.lit("unknown")).alias("source"),
                 F.count_distinct(event_date("time")).cast("int").alias("active_days")))
