"""The daily cube on a hand-sized day, and its laws on the sample logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulseboard import schemas
from pulseboard.operators import cube
from pulseboard.sources.tables import read_feed_actions, read_message_actions
from tests.conftest import data_dir

DAY = dt.date(2025, 10, 4)
T = dt.datetime(2025, 10, 4, 12, 0)
PROFILES = {1: (0, 20, "iOS"), 2: (1, 30, "Android"), 3: (1, 20, "Android"), 4: (0, 30, "iOS")}


def feed_rows(spark):
    counts = {1: (3, 1), 2: (2, 0), 3: (0, 0), 4: (5, 2)}
    rows = []
    for user, (views, likes) in counts.items():
        g, a, os = PROFILES[user]
        rows += [(user, 1, "view", T, g, a, "C", "X", os, "ads", 1)] * views
        rows += [(user, 1, " Like", T, g, a, "C", "X", os, "ads", 1)] * likes
    return spark.createDataFrame(rows, schemas.FEED_ACTIONS)


def message_rows(spark):
    sends = {1: [2, 2], 2: [1], 3: [1, 4], 4: []}
    rows = []
    for user, targets in sends.items():
        g, a, os = PROFILES[user]
        rows += [(user, r, T, "ads", 1, g, a, "C", "X", os) for r in targets]
    return spark.createDataFrame(rows, schemas.MESSAGE_ACTIONS)


def slice_of(df, dimension):
    cols = ["dimension_value", "views", "likes", "messages_received", "messages_sent", "users_received",
            "users_sent"]
    return {tuple(r)[0]: tuple(r)[1:] for r in df.where(F.col("dimension") == dimension).select(*cols).collect()}


def test_senders_gender_slice(spark):
    out = cube.daily_cube(feed_rows(spark), message_rows(spark), DAY)
    assert slice_of(out, "gender") == {"0": (3, 1, 2, 2, 2, 1), "1": (2, 0, 2, 1, 1, 1)}


def test_all_users_gender_slice(spark):
    out = cube.daily_cube(feed_rows(spark), message_rows(spark), DAY, population="all")
    assert slice_of(out, "gender") == {"0": (8, 3, 3, 2, 3, 1), "1": (2, 0, 2, 3, 1, 3)}


def test_received_counts_once_for_two_profiles(spark):
    feed = feed_rows(spark).unionByName(spark.createDataFrame(
        [(1, 1, "view", T, 0, 21, "C", "X", "iOS", "ads", 1)], schemas.FEED_ACTIONS))
    messages = message_rows(spark).unionByName(spark.createDataFrame(
        [(1, 3, T, "ads", 1, 0, 21, "C", "X", "iOS")], schemas.MESSAGE_ACTIONS))
    users = cube.user_daily(feed, messages).where("user_id = 1").orderBy("age").collect()
    assert [(r.age, r.messages_received) for r in users] == [(20, 2), (21, 0)]


def test_receive_only_user_is_kept_in_all(spark):
    messages = message_rows(spark).unionByName(spark.createDataFrame(
        [(2, 9, T, "ads", 1, 1, 30, "C", "X", "Android")], schemas.MESSAGE_ACTIONS))
    rows = cube.user_daily_all(feed_rows(spark), messages).where("user_id = 9").collect()
    assert len(rows) == 1 and rows[0].gender is None and rows[0].messages_received == 1


def test_dimensions_share_totals_on_sample_logs(spark):
    source = data_dir("odd")
    feed, messages = read_feed_actions(spark, source), read_message_actions(spark, source)
    out = cube.daily_cube(feed, messages, DAY, population="all")
    totals = out.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in cube.MEASURES]).collect()
    assert len({tuple(r)[1:] for r in totals}) == 1
    day_msgs = cube.on_day(messages, DAY)
    sent = totals[0]["messages_sent"]
    assert sent == day_msgs.count()
    assert totals[0]["messages_received"] == day_msgs.where("receiver_id IS NOT NULL").count()


def test_user_daily_all_columns_sum_to_log_totals(spark):
    source = data_dir("odd")
    feed, messages = read_feed_actions(spark, source), read_message_actions(spark, source)
    totals = cube.user_daily_all(feed, messages).agg(F.sum("messages_sent"), F.sum("messages_received")).first()
    assert totals[0] == messages.count()
    assert totals[1] == messages.where("receiver_id IS NOT NULL").count()
