"""Logs and exports that arrive in parts, out of order, or without faults."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulseboard import schemas
from pulseboard.operators import cleaning
from pulseboard.plans import activity, ingest
from pulseboard.sources.storage import table_location
from pulseboard.sources.tables import read_feed_actions
from pulseboard.sources.tsv import read_tsv
from pulseboard.streaming import buckets
from tests.conftest import data_dir


def test_stream_over_files_written_in_another_order(spark, scratch_dir):
    log = read_feed_actions(spark, data_dir("sf0.001"))
    folder = os.path.join(scratch_dir, "feed_actions.parquet")
    middle = F.lit("2025-09-18").cast("timestamp_ntz")
    for late, part in ((True, log.where(F.col("time") >= middle)), (False, log.where(F.col("time") < middle))):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        part.coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, name), (1_700_000_000 + (0 if late else 1000),) * 2)
    columns = activity.run_feed_buckets(spark, scratch_dir).columns
    expected = {tuple(r) for r in activity.run_feed_buckets(spark, scratch_dir).collect()}
    got = {tuple(r) for r in buckets.run_stream_feed_buckets(spark, scratch_dir).select(columns).collect()}
    assert got <= expected and len(expected) - len(got) <= 2  # the last buckets are still open


def test_bad_lines_of_an_export_delivered_in_parts(spark, scratch_dir):
    target, quarantine = os.path.join(scratch_dir, "parsed"), os.path.join(scratch_dir, "bad")
    for line_no in (1, 2, 2):
        part = spark.createDataFrame([(1, line_no, f"made-up junk {line_no}")], schemas.FEED_DUMPS)
        ingest.ingest_dump_lines(spark, part, target, quarantine, os.path.join(scratch_dir, "begun"))
    assert sorted(r.line_no for r in spark.read.parquet(quarantine).collect()) == [1, 2]


def test_cleaning_a_clean_log(spark, scratch_dir):
    clean = ingest.run_clean_feed_actions(spark, data_dir("sf0.001")).limit(50)
    clean.select(*schemas.FEED_ACTIONS.fieldNames()).write.parquet(os.path.join(scratch_dir, "feed_actions.parquet"))
    assert ingest.run_clean_feed_actions(spark, scratch_dir).count() == 50


def test_cleaning_counts_the_given_log_only(spark, scratch_dir):
    log = read_feed_actions(spark, data_dir("odd"))
    first = log.agg(F.min(F.to_date("time"))).first()[0]
    one_day = log.where(F.to_date("time") == first)
    for part in (log, one_day):
        ingest.clean_log_job(spark, part, cleaning.split_feed_actions, cleaning.has_valid_action(), "feed_actions",
                             scratch_dir)
    clean, rejected = cleaning.split_feed_actions(one_day)
    counts = spark.read.parquet(table_location(spark, scratch_dir, "clean_feed_actions_report")).first()
    assert (counts.rows, counts.clean_rows, counts.invalid_rows) == (one_day.count(), clean.count(), rejected.count())
    assert counts.repeated_rows >= 0


def test_a_day_without_clean_rows_loses_its_stored_ones(spark, scratch_dir):
    log = read_feed_actions(spark, data_dir("sf0.001"))
    first = log.agg(F.min(F.to_date("time"))).first()[0]
    spoilt = log.withColumn("action", F.when(F.to_date("time") > first, F.col("action")))
    for part in (log, spoilt):
        clean = ingest.clean_log_job(spark, part, cleaning.split_feed_actions, cleaning.has_valid_action(), "feed_actions",
                                     scratch_dir)
    assert clean.where(F.col("event_date") == first).count() == 0
    assert clean.count() == cleaning.split_feed_actions(spoilt)[0].count() > 0


def test_new_exports_are_loaded_without_reading_stored_rows(spark, scratch_dir):
    paths = [os.path.join(scratch_dir, name) for name in ("parsed", "bad", "begun")]
    # Made-up export lines.
    line = "{}\t12\tview\t2025-09-02 14:37:56\t1\t30\tC\tD\tiOS\tads\t2"

    def load(*lines):
        ingest.ingest_dump_lines(spark, spark.createDataFrame(list(lines), schemas.FEED_DUMPS), *paths)
        return sorted((r.dump_id, r.line_no) for r in spark.read.parquet(paths[0]).collect())

    assert load((1, 1, line.format(7))) == [(1, 1)]
    assert load((1, 1, line.format(7)), (1, 2, line.format(8)), (2, 1, line.format(9))) == [(1, 1), (1, 2), (2, 1)]
    # A run that stopped before any row was stored is made good by the next.
    spark.createDataFrame([(3,)], ingest.LEDGER).write.mode("append").parquet(paths[2])
    assert load((3, 1, line.format(7))) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert sorted(r.dump_id for r in spark.read.parquet(paths[2]).collect()) == [1, 2, 3]


def test_quotes_in_tab_separated_text_are_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "names.tsv")
    with open(path, "w") as out:
        out.write('name\tn\n"Nick\t1\n')
    assert [tuple(r) for r in read_tsv(spark, path).collect()] == [('"Nick', 1)]
