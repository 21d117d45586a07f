"""Which users will come back next week, learned from how often past users did.

A user's days are one number with a bit for each day, so that every past week
can be replayed from a single aggregation of the log: what was known before it,
and who then came.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import event_date
from pulseboard.sources.storage import ensure_lineage_checkpoints

WEEK = 7
#: Days before the forecast that single visits are remembered for, one bit each.
REMEMBERED = 62
#: Past weeks that the model learns from.
LESSONS = 3
SIGNALS = ["away", "last_week", "visits", "regularity"]


def user_days(feed: DataFrame) -> DataFrame:
    """``(user_id, days, first, returned)`` of users seen up to a week before the log's last date.

    Bit i of ``days`` tells of a visit i days before that date, ``first`` is
    how many days before it the user appeared, and ``returned`` whether they
    came in the week after it.
    """
    last = feed.select(F.max(event_date("time"))).scalar()
    ages = feed.select("user_id", (F.datediff(last, event_date("time")) - WEEK).alias("age"))
    bit = F.when(F.col("age").between(0, REMEMBERED - 1),
                 F.call_function("shiftleft", F.lit(1).cast("long"), F.col("age")))
    return (ages.groupBy("user_id").agg(F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("days"),
                                        F.max("age").alias("first"), (F.min("age") < 0).alias("returned"))
            .where("first >= 0"))


def _signals(days: Column, first: Column) -> list[Column]:
    """What is known of a user on the day of bit 0."""
    lowest = days.bitwiseAND(-days)
    away = F.when(days == 0, REMEMBERED).otherwise(F.bit_count(lowest - 1))
    visits = F.bit_count(days)
    known = F.least(first + 1, F.lit(REMEMBERED))
    values = [F.log1p(away), F.bit_count(days.bitwiseAND(F.lit(2**WEEK - 1))) / WEEK, F.log1p(visits), visits / known]
    return [value.cast("double").alias(name) for value, name in zip(values, SIGNALS)]


def _lessons(users: DataFrame) -> DataFrame:
    """Signals before each past week with ``came`` (1 or 0) and the number of users alike in all."""
    weeks = []
    for week in range(1, LESSONS + 1):
        came = F.shiftrightunsigned("days", WEEK * (week - 1)).bitwiseAND(F.lit(2**WEEK - 1)) != 0
        first = F.col("first") - WEEK * week
        weeks.append(F.when(first >= 0, F.struct(F.shiftrightunsigned("days", WEEK * week).alias("days"),
                                                 first.alias("first"), came.cast("double").alias("came"))))
    past = users.select(F.inline(F.array_compact(F.array(*weeks))))
    return (past.select(*_signals(F.col("days"), F.col("first")), "came")
            .groupBy(*SIGNALS, "came").agg(F.count("*").cast("double").alias("users")))


def forecast_returns(feed: DataFrame) -> DataFrame:
    """``user_id, returned, score``: the chance of a visit in the log's last seven days, seen from before them.

    ``score`` rests only on rows from before that week, so ``returned`` is a
    fair test of it.  A log too short to hold a past week gives every user 0.5.
    """
    ensure_lineage_checkpoints(feed.sparkSession)
    users = user_days(feed).checkpoint()
    lessons = _lessons(users).checkpoint()
    if lessons.isEmpty():
        return users.select("user_id", "returned", F.lit(0.5).alias("score"))
    vectors = VectorAssembler(inputCols=SIGNALS, outputCol="signals")
    model = LogisticRegression(featuresCol="signals", labelCol="came", weightCol="users", regParam=0.001).fit(
        vectors.transform(lessons))
    known = users.select("user_id", "returned", *_signals(F.col("days"), F.col("first")))
    return model.transform(vectors.transform(known)).select(
        "user_id", "returned", vector_to_array("probability")[1].alias("score"))
