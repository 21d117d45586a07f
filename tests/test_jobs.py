"""Stored tables: reruns replace instead of repeating, other partitions stay, plans stay on the JVM."""

from __future__ import annotations

import os

import pytest
from pulseboard.plans import activity, alerts, cube, experiments, ingest
from pulseboard.sources.tables import read_feed_dumps
from tests.conftest import data_dir


def test_backfill_matches_daily_runs(spark, scratch_dir):
    source = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "cube")
    whole = cube.backfill_job(spark, source, target=target).collect()
    day = cube.daily_cube_job(spark, source, as_of="2025-10-05 00:00:00", target=os.path.join(scratch_dir, "one"))
    assert sorted(r for r in whole if r.event_date.isoformat() == "2025-10-04") == sorted(day.collect())
    again = cube.backfill_job(spark, source, target=target).collect()
    assert sorted(again) == sorted(whole)


def test_ingest_rerun_adds_nothing(spark, scratch_dir):
    dumps = read_feed_dumps(spark, data_dir("odd"))
    target, bad, begun = (os.path.join(scratch_dir, name) for name in ("feed", "bad", "begun"))
    counts = ingest.ingest_dump_lines(spark, dumps, target, bad, begun).first()
    ingest.ingest_dump_lines(spark, dumps, target, bad, begun)
    stored = ingest.read_ingested(spark, target)
    assert stored.count() == counts.parsed
    assert spark.read.parquet(bad).count() == counts.bad
    assert counts.parsed + counts.skipped + counts.bad == dumps.count()


PLANNED = [activity.run_feed_user_daily, activity.run_daily_kpis, activity.run_active_users,
           activity.run_retention_by_source, cube.run_user_daily_all, alerts.run_alert_backtest,
           experiments.run_bucket_metrics, experiments.run_poisson_bootstrap, experiments.run_mann_whitney_user_ctr]


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_plans_call_no_python(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_day_filters_reach_the_scan(spark):
    from pulseboard.operators import activity as ops
    from pulseboard.sources.tables import read_feed_actions
    plan = ops.kpi_trend(read_feed_actions(spark, data_dir("sf0.001")), "2025-10-04")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2025-09-27" in plan
