"""The experiment calendar join on hand-made calendars."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from pulseboard import schemas
from pulseboard.operators import experiments as ex
from pulseboard.sources.tables import read_experiments, read_feed_actions
from tests.conftest import data_dir

T = dt.datetime(2025, 9, 16, 10, 0)


def feed(spark):
    rows = [(1, 1, "view", T, 0, 30, "C", "X", "iOS", "ads", 1),
            (1, 1, "LIKE", T, 0, 30, "C", "X", "iOS", "ads", 1),
            (2, 1, "view", T, 0, 30, "C", "X", "iOS", "ads", 2),
            (3, 1, "view", T + dt.timedelta(days=10), 0, 30, "C", "X", "iOS", "ads", 1),
            (4, 1, "view", T, 0, 30, "C", "X", "iOS", "ads", None)]
    return spark.createDataFrame(rows, schemas.FEED_ACTIONS)


def calendar(spark, rows):
    return spark.createDataFrame(rows, schemas.EXPERIMENTS)


def test_overlapping_experiments_share_a_group(spark):
    exps = calendar(spark, [
        (1, "x", "ab", dt.date(2025, 9, 15), dt.date(2025, 9, 21), 1, 2),
        (2, "y", "ab", dt.date(2025, 9, 16), dt.date(2025, 9, 30), 3, 1),
    ])
    got = {(r.experiment_id, r.user_id): (r.side, r.likes, r.views) for r in ex.user_ctr(feed(spark), exps).collect()}
    assert got == {(1, 1): ("a", 1, 1), (1, 2): ("b", 0, 1), (2, 1): ("b", 1, 1), (2, 3): ("b", 0, 1)}


def test_group_named_twice_counts_once(spark):
    exps = calendar(spark, [(1, "x", "aa", dt.date(2025, 9, 15), dt.date(2025, 9, 21), 1, 1)])
    rows = ex.user_ctr(feed(spark), exps).collect()
    assert [(r.user_id, r.side, r.views) for r in rows] == [(1, "a", 1)]


def test_group_sizes_count_period_users_of_any_group(spark):
    exps = calendar(spark, [(1, "x", "ab", dt.date(2025, 9, 15), dt.date(2025, 9, 21), 1, 2)])
    got = {r.exp_group: (r.users, r.period_users) for r in ex.group_sizes(feed(spark), exps).collect()}
    assert got == {1: (1, 3), 2: (1, 3)}


def test_split_balance_equals_plain_sums(spark):
    source = data_dir("odd")
    users: dict[tuple, dict] = {}
    calendar = {e.experiment_id: e for e in read_experiments(spark, source).collect()}
    for row in read_feed_actions(spark, source).collect():
        for e in calendar.values():
            if row.exp_group in (e.group_a, e.group_b) and e.start_date <= row.time.date() <= e.end_date:
                seen = users.setdefault((e.experiment_id, row.exp_group == e.group_a, row.user_id), {})
                for name in ex.ATTRIBUTES:
                    if row[name] is not None:
                        seen[name] = min(seen.get(name, (row.time, row[name])), (row.time, row[name]))
    got = {(r.experiment_id, r.attribute): r for r in ex.split_balance(
        read_feed_actions(spark, source), read_experiments(spark, source)).collect()}
    assert len(got) == 5 * len(calendar)
    for (experiment, attribute), row in got.items():
        counts = Counter((on_a, seen.get(attribute, (0, None))[1] if attribute != "size" else "")
                         for (e, on_a, _), seen in users.items() if e == experiment)
        counts = {key: n for key, n in counts.items() if key[1] is not None}
        n_a, n_b = (sum(n for (on_a, _), n in counts.items() if on_a is side) for side in (True, False))
        assert (row.n_a, row.n_b) == (n_a, n_b)
        values = {value for _, value in counts}
        if attribute == "size":
            df, expected = 1, {(side, ""): (n_a + n_b) / 2 for side in (True, False)}
        else:
            df = len(values) - 1
            expected = {(side, v): n * (counts.get((True, v), 0) + counts.get((False, v), 0)) / (n_a + n_b)
                        for side, n in ((True, n_a), (False, n_b)) for v in values}
        statistic = sum((counts.get(key, 0) - e) ** 2 / e for key, e in expected.items())
        assert row.df == df and row.statistic == pytest.approx(statistic)
        # Upper tail by integrating the density; the square of a normal value needs care near 0, so u = sqrt(x).
        steps = [statistic ** 0.5 * (i + 0.5) / 20_000 for i in range(20_000)]
        below = sum(2 * u ** (df - 1) * math.exp(-u * u / 2) for u in steps) * statistic ** 0.5 / 20_000
        assert row.p_value == pytest.approx(1 - below / (2 ** (df / 2) * math.gamma(df / 2)), abs=1e-6)


def test_split_balance_without_users(spark):
    feed, experiments = read_feed_actions(spark, data_dir("odd")), read_experiments(spark, data_dir("odd"))
    rows = ex.split_balance(feed.limit(0), experiments).collect()
    assert len(rows) == 5 * experiments.count()
    assert {tuple(r)[2:] for r in rows} == {(0, 0, None, None, None)}
    one_sided = ex.split_balance(feed.where("exp_group = 1 or exp_group = 3"), experiments)
    assert one_sided.where("attribute <> 'size' and (n_a = 0 or n_b = 0) and p_value is not null").count() == 0
