"""Size checks before a table is shipped to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it has at most ``max_rows`` rows.

    Past the limit the join is left to the planner, which shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
