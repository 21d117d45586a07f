"""The run time of scheduled jobs.

Jobs never read the clock.  A scheduler passes ``as_of``; when it does not,
the session setting ``pulseboard.as_of`` is used, and failing that the
default run time below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

AS_OF_CONF = "pulseboard.as_of"
# Default run time: the scheduled run the day after the last full day of the sample logs.
DEFAULT_AS_OF = "2025-10-05 14:37:00"


def resolve_as_of(spark: SparkSession, as_of: str | dt.datetime | None) -> dt.datetime:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(str(as_of))


def yesterday(as_of: dt.datetime) -> dt.date:
    return as_of.date() - dt.timedelta(days=1)
