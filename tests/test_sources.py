"""Readers and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseboard import schemas
from pulseboard.plans.cube import read_cube, store_cube
from pulseboard.sources.tsv import read_tsv, write_tsv
from tests.conftest import data_dir


def test_read_tsv_with_header_and_null_token(spark, scratch_dir):
    # Made-up export in the tab-separated layout of the feed dumps.
    path = os.path.join(scratch_dir, "dump.tsv")
    with open(path, "w") as fh:
        fh.write("\t".join(schemas.FEED_DUMP_COLUMNS) + "\n")
        fh.write("7\t12\tview\t2025-09-02 14:37:56\t1\t30\tC\tD\tiOS\tads\t2\n")
        fh.write("8\t\\N\tlike\t2025-09-02 14:40:00\t\\N\t31\tC\tD\tAndroid\torganic\t3\n")
    typed = read_tsv(spark, path, schemas.FEED_ACTIONS).orderBy("user_id").collect()
    assert [r.post_id for r in typed] == [12, None] and typed[1].gender is None
    assert typed[0].time.isoformat() == "2025-09-02T14:37:56"
    inferred = read_tsv(spark, path)
    assert inferred.columns == schemas.FEED_DUMP_COLUMNS and inferred.count() == 2


def test_tsv_keeps_every_value_and_finds_columns_by_name(spark, scratch_dir):
    # Made-up values that break careless text formats.
    texts = [None, "", "\\N", "\\\\N", "N", "a\tb", "line\nbreak\r\n", "\\n", "\\\n", "\\\\", "\\t\\\\t\t", ' "quoted" ', "'",
             "#", "\0\b\f", "é e\u0301 中", "  ", "\u2028", ",", "user_id", "\\"]
    when = dt.datetime(2025, 9, 2, 23, 59, 59, 123456)
    rows = [(i, text, when, texts[-i], None if i % 2 else i / 7) for i, text in enumerate(texts)] * 2
    table = spark.createDataFrame(rows, "user_id long, action string, time timestamp_ntz, city string, x double")
    path = os.path.join(scratch_dir, "parts")
    write_tsv(table.repartition(3), os.path.join(path, "one"))
    write_tsv(table.select("city", "x", F.lit("other").alias("other"), "time", "action", "user_id"), os.path.join(path, "two"))
    got = read_tsv(spark, f"{path}/*", table.schema)
    assert got.schema == table.schema
    assert sorted(map(repr, got.collect())) == sorted(map(repr, [*table.collect()] * 2))


def test_tsv_without_a_fitting_header_fails(spark, scratch_dir):
    for name, text in {"none": "1\t2\n", "short": "a\tb\n1\n", "two": "a\tb\n1\t2\nb\ta\n1\t2\n"}.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
        with pytest.raises(Exception, match="not as many fields"):
            read_tsv(spark, os.path.join(scratch_dir, name), StructType.fromDDL("a int, b int")).collect()


def test_a_day_recomputed_as_empty_loses_its_old_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "emptied_cube")
    days = [dt.date(2025, 10, day) for day in (2, 3, 4)]
    blank = {field.name: None for field in schemas.DAILY_CUBE}
    rows = spark.createDataFrame([tuple((blank | {"event_date": day}).values()) for day in days], schemas.DAILY_CUBE)
    store_cube(spark, rows, path, F.lit(True))
    store_cube(spark, rows.limit(0), path, F.col("event_date") == F.lit(days[2]))
    assert {r.event_date for r in read_cube(spark, path).collect()} == set(days[:2])
    store_cube(spark, rows.where(F.col("event_date") == F.lit(days[0])), path, F.col("event_date") <= F.lit(days[1]))
    assert [r.event_date for r in read_cube(spark, path).collect()] == days[:1]


def test_trend_series_unpivots_four_metrics(spark):
    from pulseboard.operators.activity import kpi_trend
    from pulseboard.plans.report import trend_series
    from pulseboard.sources.tables import read_feed_actions
    trend = kpi_trend(read_feed_actions(spark, data_dir("sf0.001")), "2025-10-04")
    series = trend_series(trend)
    assert series.count() == 4 * trend.count()
    assert {r.metric for r in series.select("metric").distinct().collect()} == {"ctr", "likes", "views", "users"}


def test_stored_rows_leave_no_shuffle_files(spark):
    from pulseboard.sources.storage import SHUFFLE_CLEANUP_CONF, store
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    kept = store(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert sorted(tuple(r) for r in kept.collect()) == [(k, 143 if k < 6 else 142) for k in range(7)]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before
