"""Users of each day as bitmaps: exact active-user and retention counts without reading the log again.

A bitmap holds 32,768 neighbouring ids in 4 KB, so a day of the log shrinks to
one bit for each possible user.  Users of a week or month are the union of its
days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import event_date, ratio
from pulseboard.operators.activity import periods


def daily_bitmaps(feed: DataFrame) -> DataFrame:
    """``(event_date, bucket, users)``: the users with any feed row on each date."""
    return (feed.groupBy(event_date("time").alias("event_date"), F.bitmap_bucket_number("user_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")))


def active_users(bitmaps: DataFrame) -> DataFrame:
    """DAU, WAU (Monday weeks) and MAU: ``(grain, period_start, users)``."""
    return (bitmaps.select("bucket", "users", F.inline(periods(F.col("event_date"))))
            .groupBy("grain", "period_start", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("users"))
            .groupBy("grain", "period_start").agg(F.sum("users").alias("users")))


def _returning(days: pd.DataFrame) -> pd.DataFrame:
    """Users of one bucket by their first date and every date they came."""
    days = days.sort_values("event_date")
    first, found = np.full(8 * len(days["users"].iloc[0]), -1), []
    for at, users in enumerate(days["users"]):
        active = np.unpackbits(np.frombuffer(users, dtype=np.uint8)).astype(bool)
        first[active & (first < 0)] = at
        counts = np.bincount(first[active], minlength=at + 1)
        found += [(days["event_date"].iloc[cohort], days["event_date"].iloc[at], counts[cohort])
                  for cohort in np.flatnonzero(counts)]
    return pd.DataFrame(found, columns=["cohort_date", "event_date", "users"])


def retention(bitmaps: DataFrame) -> DataFrame:
    """``(cohort_date, day_offset, cohort_users, active_users, retention)`` for every offset the log reaches.

    Each bucket's days are followed in one task, at most 4 KB for each.
    """
    returning = (bitmaps.groupBy("bucket").applyInPandas(_returning, "cohort_date date, event_date date, users long")
                 .groupBy("cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset"))
                 .agg(F.sum("users").alias("active_users")))
    last_day = bitmaps.select(F.max("event_date")).scalar()
    grid = returning.where("day_offset = 0").select(
        "cohort_date", F.col("active_users").alias("cohort_users"),
        F.explode(F.sequence(F.lit(0), F.datediff(last_day, "cohort_date"))).alias("day_offset"))
    return (grid.join(returning, ["cohort_date", "day_offset"], "left").fillna(0, ["active_users"])
            .select("cohort_date", "day_offset", "cohort_users", "active_users",
                    ratio("active_users", "cohort_users").alias("retention")))
