"""Audience composition: where the week's users come from, what they do and how sticky they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import count_likes, count_views, event_date, ratio
from pulseboard.operators.activity import first_source


def audience_flow(feed: DataFrame) -> DataFrame:
    """Weekly (Monday weeks) feed audience by status.

    'new' users are in their first active week, 'retained' were also active
    the week before, 'returned' come back after at least one idle week, and
    'gone' were active the week before but not in this one.  Weeks after the
    log's last week report nobody as gone.

    One shuffle reduces the log to distinct user-weeks; the lag that finds
    each user's previous active week runs over that user's weeks only.
    """
    weeks = feed.select("user_id", F.trunc(event_date("time"), "week").alias("week")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("week")
    tagged = (weeks.withColumn("prev", F.lag("week").over(by_user))
              .withColumn("next", F.lead("week").over(by_user)))
    status = (F.when(F.col("prev").isNull(), "new")
              .when(F.col("prev") == F.date_sub("week", 7), "retained")
              .otherwise("returned"))
    active = tagged.select(F.col("week").alias("week_start"), status.alias("status"), "user_id")
    last_week = feed.select(F.trunc(F.to_date(F.max("time")), "week")).scalar()
    gone = (tagged.where((F.col("next").isNull() | (F.col("next") != F.date_add("week", 7)))
                         & (F.date_add("week", 7) <= last_week))
            .select(F.date_add("week", 7).alias("week_start"), F.lit("gone").alias("status"), "user_id"))
    return (active.unionByName(gone).groupBy("week_start", "status")
            .agg(F.count("*").alias("users")))


def top_posts(feed: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` posts with most views (ties by smaller post_id), with likes and CTR.

    The rank limit is applied per map task before the shuffle (Spark's window
    group limit), so each task forwards at most ``k`` posts per day.
    """
    posts = (feed.where(F.col("post_id").isNotNull())
             .groupBy(event_date("time").alias("date"), "post_id")
             .agg(count_views().alias("views"), count_likes().alias("likes")))
    w = Window.partitionBy("date").orderBy(F.desc("views"), F.asc("post_id"))
    return (posts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("ctr", ratio("likes", "views"))
            .select("date", F.col("rank").cast("int").alias("rank"), "post_id", "views", "likes", "ctr"))


def messenger_kpis(messages: DataFrame) -> DataFrame:
    """Per day: distinct senders and recipients, messages and messages per sender."""
    return (messages.groupBy(event_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("senders"),
                 F.count_distinct("receiver_id").alias("receivers"),
                 F.count("*").alias("messages"))
            .withColumn("messages_per_sender", ratio("messages", "senders")))


def stickiness(feed: DataFrame, window_days: int = 30) -> DataFrame:
    """Per day with feed rows: DAU, users active in the trailing ``window_days`` days, and DAU / MAU.

    A user-day keeps its user in the trailing count for ``window_days`` days.
    What it adds to the days that the user's previous one covers is a first day
    (+1) and a day after the last (-1); their running sum over the calendar is
    the trailing count, with two rows for each user-day however long the window.
    """
    user_days = feed.select("user_id", event_date("time").alias("d")).distinct()
    previous = F.lag("d").over(Window.partitionBy("user_id").orderBy("d"))
    added = user_days.withColumn("from", F.greatest("d", F.date_add(previous, window_days)))
    changes = [(F.col("d"), 1, 0), (F.col("from"), 0, 1), (F.date_add("d", window_days), 0, -1)]
    steps = added.select(F.inline(F.array(*(
        F.struct(date.alias("date"), F.lit(active).alias("active"), F.lit(step).alias("step"))
        for date, active, step in changes))))
    # One row for each day from here on.
    days = steps.groupBy("date").agg(F.sum("active").alias("dau"), F.sum("step").alias("step"))
    return (days.withColumn("mau", F.sum("step").over(Window.orderBy("date"))).where(F.col("dau") > 0)
            .withColumn("stickiness", ratio("dau", "mau")).select("date", "dau", "mau", "stickiness"))


def audience_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: users of the feed only, of the messenger only (as senders) and of both."""
    f = feed.select(event_date("time").alias("date"), "user_id", F.lit(1).alias("in_feed")).distinct()
    m = messages.select(event_date("time").alias("date"), "user_id", F.lit(1).alias("in_msg")).distinct()
    both = f.join(m, ["date", "user_id"], "full")
    return (both.groupBy("date")
            .agg(F.count_if(F.col("in_feed").isNotNull() & F.col("in_msg").isNull()).alias("feed_only"),
                 F.count_if(F.col("in_feed").isNull() & F.col("in_msg").isNotNull()).alias("messenger_only"),
                 F.count_if(F.col("in_feed").isNotNull() & F.col("in_msg").isNotNull()).alias("both")))


def ctr_by_source(feed: DataFrame) -> DataFrame:
    """Per day and acquisition source: active users, views, likes and CTR.

    A user's source is that of their earliest row carrying one ('unknown' if
    none), so a user counts under one source for life.  Rows are reduced per
    user and day before they meet the per-user sources, and both sides are
    keyed by user.
    """
    per_user_day = (feed.groupBy(event_date("time").alias("date"), "user_id")
                    .agg(count_views().alias("views"), count_likes().alias("likes")))
    sources = feed.groupBy("user_id").agg(F.coalesce(first_source(), F.lit("unknown")).alias("source"))
    return (per_user_day.join(sources, "user_id")
            .groupBy("date", "source")
            .agg(F.count("*").alias("users"), F.sum("views").cast("long").alias("views"),
                 F.sum("likes").cast("long").alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))
