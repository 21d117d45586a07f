"""Column expressions shared by the operators.

Everything here builds plain Spark SQL expressions evaluated on the JVM
(almost all inside whole-stage code generation); nothing calls back into
Python.
"""

from pulseboard.functions.columns import (
    action_of, bucket_start, count_likes, count_views, event_date, hm_label,
    is_like, is_view, ratio, wall_clock_literal,
)

__all__ = ["action_of", "bucket_start", "count_likes", "count_views", "event_date", "hm_label",
           "is_like", "is_view", "ratio", "wall_clock_literal"]
