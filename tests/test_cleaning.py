"""Export parsing and log cleaning, checked against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re

import duckdb
import pytest

from pulseboard import schemas
from pulseboard.operators import cleaning
from pulseboard.sources.tables import read_feed_actions, read_feed_dumps, read_message_actions
from tests.conftest import data_dir

HEADER = "\t".join(schemas.FEED_DUMP_COLUMNS)
INT = re.compile(r"-?[0-9]+")
LIMITS = {"long": 2 ** 63, "int": 2 ** 31}


def parse_line(line: str):
    """Plain statement of the export rules: ('skipped'|'bad'|'parsed', values)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "" or line == HEADER:
        return "skipped", None
    f = line.split("\t")
    if len(f) != 11:
        return "bad", None

    def integer(text, kind, nullable):
        if nullable and text == "\\N":
            return True, None
        if not INT.fullmatch(text):
            return False, None
        v = int(text)
        return -LIMITS[kind] <= v < LIMITS[kind], v

    ok_u, user_id = integer(f[0], "long", False)
    if not ok_u:
        return "bad", None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", f[3]):
        return "bad", None
    try:
        t = dt.datetime.strptime(f[3], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad", None
    vals = {}
    for i, kind in ((1, "long"), (4, "int"), (5, "int"), (10, "int")):
        ok, v = integer(f[i], kind, True)
        if not ok:
            return "bad", None
        vals[i] = v

    def text(s):
        return None if s == "\\N" else s

    return "parsed", (user_id, vals[1], text(f[2]), t, vals[4], vals[5], text(f[6]), text(f[7]),
                      text(f[8]), text(f[9]), vals[10])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_parse_feed_dumps_matches_rules(spark, dataset):
    source = data_dir(dataset)
    raw = duckdb.execute(
        f"SELECT dump_id, line_no, line FROM read_parquet('{os.path.join(source, 'feed_dumps.parquet')}')"
    ).fetchall()
    expected = {}
    for dump_id, line_no, line in raw:
        status, values = parse_line(line)
        expected[(dump_id, line_no)] = (status, values)
    got = cleaning.parse_feed_dumps(read_feed_dumps(spark, source)).collect()
    assert len(got) == len(expected)
    for r in got:
        status, values = expected[(r["dump_id"], r["line_no"])]
        assert r["status"] == status, (r["line"], status)
        if status == "parsed":
            assert tuple(r[c] for c in schemas.FEED_DUMP_COLUMNS) == values
        if status == "bad":
            assert r["reason"] is not None


def test_parse_edge_lines(spark):
    # Made-up export lines covering each rule.
    good = "7\t12\tview\t2025-09-02 14:37:56\t1\t30\tC\tD\tiOS\tads\t2"
    lines = [
        good, good + "\r", good + "\r\r", "", "\r", HEADER, HEADER + "\r",
        good.replace("2025-09-02", "2025-02-30"), good.replace("14:37:56", "24:00:00"),
        good.replace("\tview\t", "\t\\N\t"), "\\N" + good[1:], good.replace("\t12\t", "\t\\N\t"),
        good.replace("\t30\t", "\t99999999999\t"), good + "\textra", "x" * 5000,
        good.replace("7\t", "+7\t", 1), good.replace("2025-09-02 14:37:56", "2025-09-02T14:37:56"),
    ]
    df = spark.createDataFrame([(1, i + 1, s) for i, s in enumerate(lines)], schemas.FEED_DUMPS)
    got = {r["line_no"]: r for r in cleaning.parse_feed_dumps(df).collect()}
    for i, s in enumerate(lines):
        status, values = parse_line(s)
        assert got[i + 1]["status"] == status, (s, got[i + 1]["status"], got[i + 1]["reason"])
    assert got[3]["status"] == "bad"  # only one carriage return is removed
    assert got[10]["action"] is None


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clean_feed_actions_rules(spark, dataset):
    source = data_dir(dataset)
    feed = read_feed_actions(spark, source)
    clean, rejected = cleaning.split_feed_actions(feed)
    path = os.path.join(source, "feed_actions.parquet")
    con = duckdb.connect()
    plain = "lower(trim(action)) IN ('view', 'like')"
    n_clean, n_rejected = (con.execute(f"SELECT count(*) FROM ({rows})").fetchone()[0] for rows in (
        f"SELECT DISTINCT * REPLACE (lower(trim(action)) AS action) FROM read_parquet('{path}') WHERE {plain}",
        f"SELECT DISTINCT * FROM read_parquet('{path}') WHERE ({plain}) IS NOT TRUE"))
    assert (clean.count(), rejected.count()) == (n_clean, n_rejected)
    assert {r[0] for r in clean.select("action").distinct().collect()} <= {"view", "like"}
    # A rerun on the clean rows changes nothing.
    again, again_rejected = cleaning.split_feed_actions(clean.drop("event_date"))
    assert again_rejected.count() == 0 and again.exceptAll(clean).count() == 0 and again.count() == n_clean


def test_rows_are_dealt_out_by_size_before_copies_are_combined(spark):
    logs = (cleaning.split_feed_actions(read_feed_actions(spark, data_dir("sf0.001"))),
            cleaning.split_message_actions(read_message_actions(spark, data_dir("sf0.001"))))
    for rows in itertools.chain(*logs):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        # The plan is printed from its end: the scan comes last, and no aggregation reads it directly.
        assert "HashAggregate" in plan
        assert plan.rindex("HashAggregate") < plan.index("REBALANCE_PARTITIONS_BY_COL") < plan.index("FileScan")


def test_rows_that_differ_in_the_spelling_of_the_action_are_one(spark):
    when = dt.datetime(2025, 9, 2)
    rows = [(1, 1, action, when, None, 30, "C", "D", "iOS", None, 1) for action in (" View", "view", "VIEW ", "like", "x", None)]
    clean, rejected = cleaning.split_feed_actions(spark.createDataFrame(rows, schemas.FEED_ACTIONS))
    assert sorted(r.action for r in clean.collect()) == ["like", "view"] and rejected.count() == 2


def test_clean_message_actions_rules(spark):
    source = data_dir("odd")
    clean, rejected = cleaning.split_message_actions(read_message_actions(spark, source))
    path = os.path.join(source, "message_actions.parquet")
    con = duckdb.connect()
    n_clean = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{path}')) WHERE receiver_id IS NOT NULL"
    ).fetchone()[0]
    assert clean.count() == n_clean
    assert rejected.where("receiver_id IS NOT NULL").count() == 0


def test_parser_agrees_with_rules_on_random_lines(spark):
    import random

    # Made-up export lines: each field well formed most of the time, so both
    # parsed and bad lines are frequent.
    rnd = random.Random(7)
    good = {
        "long": ["0", "7", "-3", "007", "9223372036854775807", "\\N"],
        "int": ["0", "7", "-3", "007", "2147483647", "-2147483648", "\\N"],
        "time": ["2025-09-02 14:37:56", "2024-02-29 00:00:00", "2025-10-05 23:59:59"],
        "text": ["view", " Like", "", "\\N", "Kazhice", "Qelöva", "a\\Nb"],
    }
    bad = {
        "long": ["9223372036854775808", "+5", " 5", "5 ", "1e3", "", "x"],
        "int": ["2147483648", "-2147483649", "+5", " 5", "1e3", "", "x"],
        "time": ["2025-02-29 10:00:00", "2025-13-01 00:00:00", "2025-09-02 24:00:00", "2025-09-02 23:59:60",
                 "2025-09-02T14:37:56", "2025-09-02 14:37", "\\N", " 2025-09-02 14:37:56"],
        "text": ["view"],
    }
    kinds = ["long", "long", "text", "time", "int", "int", "text", "text", "text", "text", "int"]
    lines = []
    for _ in range(400):
        fields = [rnd.choice(good[k] if rnd.random() < 0.85 else bad[k]) for k in kinds]
        if fields[0] == "\\N":
            fields[0] = rnd.choice(["\\N", "12"])
        n = rnd.choice([11] * 8 + [10, 12])
        line = "\t".join((fields + ["extra"])[:n])
        line += rnd.choice(["", "", "", "\r", "\r\r", "\n"])
        lines.append(line)
    df = spark.createDataFrame([(9, i + 1, s) for i, s in enumerate(lines)], schemas.FEED_DUMPS)
    got = {r["line_no"]: r for r in cleaning.parse_feed_dumps(df).collect()}
    statuses = []
    for i, line in enumerate(lines):
        status, values = parse_line(line)
        statuses.append(status)
        row = got[i + 1]
        assert row["status"] == status, (line, row["reason"])
        if status == "parsed":
            assert tuple(row[c] for c in schemas.FEED_DUMP_COLUMNS) == values, line
    assert statuses.count("parsed") >= 40 and statuses.count("bad") >= 40
