"""Streams against batch: closed buckets, alerts and export lines, across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pulseboard import schemas
from pulseboard.operators import buckets
from pulseboard.plans import alerts
from pulseboard.sources.tables import read_feed_actions, read_feed_dumps, read_message_actions
from pulseboard.streaming import alerts as stream_alerts
from pulseboard.streaming import buckets as stream_buckets
from pulseboard.streaming import ingest as stream_ingest
from pulseboard.streaming.sources import event_time, read_log_stream, wall_clock
from tests.conftest import data_dir

CUTS = [dt.datetime(2025, 9, 12), dt.datetime(2025, 9, 24)]


def write_in_chunks(df, folder, name, chunks):
    """Write ``df`` as one file per time chunk, oldest first, and return how many were written."""
    path = os.path.join(folder, f"{name}.parquet")
    for lo, hi in chunks:
        part = df
        if lo is not None:
            part = part.where(F.col("time") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("time") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(path)
    return path


def closed(df, max_time):
    return df.where(F.col("ts") + F.expr("INTERVAL 15 MINUTES") <= F.lit(max_time - dt.timedelta(minutes=15)))


def test_stream_buckets_equal_batch_across_restart(spark, scratch_dir):
    feed = read_feed_actions(spark, data_dir("sf0.001"))
    src = os.path.join(scratch_dir, "logs")
    write_in_chunks(feed, src, "feed_actions", [(None, CUTS[0]), (CUTS[0], CUTS[1])])
    target, checkpoint = os.path.join(scratch_dir, "buckets"), os.path.join(scratch_dir, "ck")

    def run():
        stream = stream_buckets.feed_bucket_stream(read_log_stream(spark, src, "feed_actions", schemas.FEED_ACTIONS))
        stream_buckets.start_bucket_sink(stream, target, checkpoint).awaitTermination()

    run()
    first = spark.read.parquet(target).count()
    write_in_chunks(feed, src, "feed_actions", [(CUTS[1], None)])
    run()
    got = spark.read.parquet(target)
    assert got.count() > first
    assert got.groupBy("ts").count().where("count > 1").count() == 0
    max_time = feed.agg(F.max("time")).first()[0]
    expected = closed(buckets.feed_buckets(feed), max_time)
    assert sorted(closed(got, max_time).collect()) == sorted(expected.collect())


def test_stream_alerts_equal_batch_verdicts(spark, scratch_dir):
    source = data_dir("sf0.001")
    messages = read_message_actions(spark, source)
    src = os.path.join(scratch_dir, "logs")
    paths = {k: os.path.join(scratch_dir, k) for k in ("state", "verdicts", "outbox", "ck")}
    for chunk in ((None, CUTS[0]), (CUTS[0], CUTS[1]), (CUTS[1], None)):  # the stream stops and starts in between
        write_in_chunks(messages, src, "message_actions", [chunk])
        stream = stream_buckets.message_bucket_stream(
            read_log_stream(spark, src, "message_actions", schemas.MESSAGE_ACTIONS))
        stream_alerts.start_alert_stream(stream, buckets.MESSAGE_METRICS, paths["state"], paths["verdicts"],
                                         paths["outbox"], paths["ck"]).awaitTermination()
    assert spark.read.parquet(paths["state"]).count() <= 2 * stream_alerts.HISTORY_ROWS * len(buckets.MESSAGE_METRICS)
    got = spark.read.parquet(paths["verdicts"]).drop("batch_id", "message")
    batch = alerts.backtest(read_feed_actions(spark, source), messages).where(
        F.col("metric").isin(*buckets.MESSAGE_METRICS))
    emitted = got.select("metric", "ts")
    expected = batch.join(emitted, ["metric", "ts"], "left_semi")
    assert got.count() == expected.count() > 0

    def rows(df):
        return sorted(tuple(None if v is None else round(v, 9) if isinstance(v, float) else v for v in r)
                      for r in df.select(*alerts.VERDICT_COLUMNS).collect())

    assert rows(got) == rows(expected)
    alerting = got.where("is_alert = 1").count()
    queued = spark.read.parquet(paths["outbox"]).count() if os.path.exists(paths["outbox"]) else 0
    assert queued == alerting


def test_stream_ingest_is_exactly_once(spark, scratch_dir):
    dumps = read_feed_dumps(spark, data_dir("odd"))
    src = os.path.join(scratch_dir, "logs")
    path = os.path.join(src, "feed_dumps.parquet")
    dumps.where("dump_id % 2 = 0").coalesce(1).write.parquet(path)
    target, bad = os.path.join(scratch_dir, "parsed"), os.path.join(scratch_dir, "bad")
    checkpoint = os.path.join(scratch_dir, "ck")

    def run():
        lines = read_log_stream(spark, src, "feed_dumps", schemas.FEED_DUMPS)
        stream_ingest.start_ingest_stream(lines, target, bad, checkpoint).awaitTermination()

    run()
    run()
    dumps.where("dump_id % 2 = 1").coalesce(1).write.mode("append").parquet(path)
    run()
    stored = spark.read.parquet(target)
    from pulseboard.operators import cleaning
    expected = cleaning.parsed_lines(cleaning.parse_feed_dumps(dumps))
    assert stored.count() == expected.count()
    assert stored.select("dump_id", "line_no").distinct().count() == stored.count()


def test_stream_ingest_of_bad_lines_alone(spark, scratch_dir):
    junk = spark.createDataFrame([(1, 1, "made-up junk")], schemas.FEED_DUMPS)
    junk.write.parquet(os.path.join(scratch_dir, "feed_dumps.parquet"))
    assert stream_ingest.run_stream_ingest_feed_dumps(spark, scratch_dir).count() == 0


def test_stream_times_pass_clock_changes(spark):
    times = [dt.datetime(2025, 10, 5, 2, 0) + i * dt.timedelta(minutes=7, microseconds=1) for i in range(30)]
    times += [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2025, 4, 6, 2, 30)]
    rows = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Australia/Sydney", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            starts = F.window(event_time("time"), "15 minutes").getField("start")
            got = rows.select("time", wall_clock(event_time("time")).alias("back"), wall_clock(starts).alias("ts")).collect()
            assert all(r.back == r.time and r.ts == r.time.replace(minute=r.time.minute // 15 * 15, second=0, microsecond=0)
                       for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_results_do_not_depend_on_the_session_time_zone(spark, scratch_dir):
    source = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    got = {}
    try:
        for tz in ("UTC", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got[tz] = [sorted(map(tuple, job(spark, source).collect()))
                       for job in (activity_buckets, alerts.run_metric_alerts)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got["UTC"] == got["Asia/Kathmandu"]


def activity_buckets(spark, source):
    return buckets.feed_buckets(read_feed_actions(spark, source))


def test_late_rows_stay_within_the_allowed_error(spark, scratch_dir):
    feed = read_feed_actions(spark, data_dir("sf0.001"))
    cut = CUTS[1]
    late = (F.col("time") >= F.lit(dt.datetime(2025, 9, 5))) & (F.col("time") < F.lit(dt.datetime(2025, 9, 6)))
    src = os.path.join(scratch_dir, "logs")
    path = os.path.join(src, "feed_actions.parquet")
    # First file: everything before the cut except one day; second file: the rest,
    # so that day's rows arrive more than two weeks behind the watermark.
    feed.where((F.col("time") < F.lit(cut)) & ~late).coalesce(1).write.parquet(path)
    feed.where((F.col("time") >= F.lit(cut)) | late).coalesce(1).write.mode("append").parquet(path)
    target, checkpoint = os.path.join(scratch_dir, "buckets"), os.path.join(scratch_dir, "ck")
    stream = stream_buckets.feed_bucket_stream(read_log_stream(spark, src, "feed_actions", schemas.FEED_ACTIONS))
    stream_buckets.start_bucket_sink(stream, target, checkpoint).awaitTermination()
    got = {r.ts: r for r in spark.read.parquet(target).collect()}
    every = {r.ts: r for r in buckets.feed_buckets(feed).collect()}
    on_time = {r.ts: r for r in buckets.feed_buckets(feed.where(~late)).collect()}
    assert len(got) == len({r for r in got})
    max_time = feed.agg(F.max("time")).first()[0]
    for ts, row in every.items():
        if ts + dt.timedelta(minutes=15) > max_time - dt.timedelta(minutes=15):
            continue
        low = on_time.get(ts)
        if low is None:
            assert ts not in got or got[ts].users_feed <= row.users_feed
            continue
        assert ts in got
        for m in ("users_feed", "views", "likes"):
            assert low[m] <= got[ts][m] <= row[m]
