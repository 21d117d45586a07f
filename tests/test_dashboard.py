"""The dashboard table follows new, repeated and withdrawn log files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pulseboard.plans import dashboard, reference_sql
from pulseboard.sources.storage import table_location
from pulseboard.sources.tables import read_feed_actions, read_message_actions
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_result


def test_a_refresh_works_out_changed_days_only(spark, scratch_dir):
    feed, cut = read_feed_actions(spark, data_dir("sf0.001")), dt.date(2025, 9, 30)
    logs, day = os.path.join(scratch_dir, "logs"), F.to_date("time")
    feed.where((day < F.lit(cut)) & (F.col("user_id") % 2 == 0)).write.parquet(os.path.join(logs, "feed_actions.parquet"))
    read_message_actions(spark, data_dir("sf0.001")).write.parquet(os.path.join(logs, "message_actions.parquet"))

    def refresh():
        days = dashboard.refresh_dashboard(spark, logs)
        whole = duckdb_result(logs, reference_sql.statement("dashboard_refresh").replace(
            "feed_actions", f"read_parquet('{logs}/feed_actions.parquet/*.parquet')").replace(
            "message_actions", f"read_parquet('{logs}/message_actions.parquet/*.parquet')"), views=False)
        assert_same_rows(dashboard.run_dashboard_refresh(spark, logs), whole)
        return days

    def written():
        folder = table_location(spark, logs, "dashboard")
        return {part: sorted(os.listdir(os.path.join(folder, part))) for part in os.listdir(folder) if "part=" in part}

    assert refresh() is None and refresh() == []
    before = written()
    late = feed.where(day.isin(cut, dt.date(2025, 9, 3)))
    late.coalesce(1).write.mode("append").parquet(os.path.join(logs, "feed_actions.parquet"))
    assert refresh() == [dt.date(2025, 9, 3), cut]
    changed = {part for part, names in written().items() if before.get(part) != names}
    assert changed == {"part=audience", "part=2025-09-03", "part=2025-09-30"}
    feed.where(day == F.lit(cut)).write.mode("overwrite").parquet(os.path.join(logs, "feed_actions.parquet"))
    assert refresh() is None
