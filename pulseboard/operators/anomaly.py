"""Rolling interquartile anomaly bands over bucketed metric series.

A series is ``(metric, ts, value)`` with one row per bucket in time order.
For row t the quartiles are the linearly interpolated 25% and 75% points of
rows t-n..t-1 (with n = 5 the second and fourth smallest), required to be all
present; the fences lie ``a`` interquartile ranges outside them.  Fences are
then averaged over a few rows: centred (t-2..t+2) for chart data, trailing
(t-2..t) for verdicts, because only those rows exist when bucket t closes.

All windows are partitioned by metric.  A series has one row per bucket of
its time span (96 a day), not per event, so a partition stays small however
large the logs grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.text import alert_text


def to_series(buckets: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns of a bucket table to ``(metric, ts, value)``."""
    wide = buckets.select("ts", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["ts"], list(metrics), "metric", "value").select("metric", "ts", "value")


def fill_gaps(buckets: DataFrame, metrics: Sequence[str], minutes: int = 15) -> DataFrame:
    """Add a zero row for every empty bucket between the first and the last one."""
    span = buckets.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {minutes} MINUTES"))).alias("ts"))
    return (grid.join(buckets.select("ts", *metrics), "ts", "left")
            .fillna(0, subset=list(metrics)))


def _order(order_col: str = "ts"):
    return Window.partitionBy("metric").orderBy(order_col)


def rolling_quartiles(series: DataFrame, n: int = 5) -> DataFrame:
    """Add q25 and q75 of the previous ``n`` rows, NULL until ``n`` rows exist."""
    w = _order()
    prev = F.array_sort(F.collect_list("value").over(w.rowsBetween(-n, -1)))
    full = F.size(prev) == n

    def at(p: float):
        pos = p * (n - 1)
        lo, frac = int(pos), pos - int(pos)
        v_lo = F.try_element_at(prev, F.lit(lo + 1))
        if frac == 0:
            return F.when(full, v_lo)
        v_hi = F.try_element_at(prev, F.lit(lo + 2))
        return F.when(full, v_lo + (v_hi - v_lo) * frac)

    return series.withColumn("q25", at(0.25)).withColumn("q75", at(0.75))


def anomaly_bands(series: DataFrame, a: float = 4.0, n: int = 5, smoothing: str = "trailing") -> DataFrame:
    """Add ``q25``, ``q75``, ``low`` and ``up`` to a series.

    ``smoothing='centered'`` averages the fences over rows t-n//2..t+(n-1)//2,
    for charts; ``'trailing'`` over rows t-n//2..t, which is what a live
    check can see.  NULL fences are skipped; with none the band is NULL.
    """
    q = rolling_quartiles(series, n)
    iqr = F.col("q75") - F.col("q25")
    q = q.withColumn("low_raw", F.col("q25") - a * iqr).withColumn("up_raw", F.col("q75") + a * iqr)
    back = -(n // 2)
    if smoothing == "centered":
        frame = _order().rowsBetween(back, (n - 1) // 2)
    elif smoothing == "trailing":
        frame = _order().rowsBetween(back, 0)
    else:
        raise ValueError(f"smoothing must be 'centered' or 'trailing', not {smoothing!r}")
    return (q.withColumn("low", F.avg("low_raw").over(frame))
            .withColumn("up", F.avg("up_raw").over(frame))
            .drop("low_raw", "up_raw"))


def detect_anomalies(series: DataFrame, a: float = 4.0, n: int = 5) -> DataFrame:
    """Verdict per row with the trailing band: is_alert and the change from the previous row.

    ``is_alert`` is 1 when the value lies strictly outside the band, else 0 (a
    NULL band never alerts).  ``change`` is |1 - value / previous value|,
    NULL for the first row or after a zero.
    """
    banded = anomaly_bands(series, a, n, "trailing")
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("up"))
    prev = F.lag("value").over(_order())
    return (banded
            .withColumn("is_alert", F.when(outside, 1).otherwise(0).cast("int"))
            .withColumn("change", F.abs(F.lit(1.0) - F.try_divide(F.col("value"), prev))))


def latest(series: DataFrame) -> DataFrame:
    """The last row of each metric's series."""
    w = Window.partitionBy("metric").orderBy(F.desc("ts"))
    return series.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_rows(series: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of each metric's series."""
    w = Window.partitionBy("metric").orderBy(F.desc("ts"))
    return series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def with_alert_message(verdicts: DataFrame, every_row: bool = False) -> DataFrame:
    """Add the alert text on alerting rows (on every row with ``every_row``), NULL elsewhere."""
    text = alert_text(F.col("metric"), F.col("value"), F.col("change"))
    return verdicts.withColumn("message", text if every_row else F.when(F.col("is_alert") == 1, text))
