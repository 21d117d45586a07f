"""Equal-width histograms on bins shared by the series being compared.

The data behind distribution plots: raw, smoothed, resampled, bootstrapped or
bucketed CTR of two experiment groups drawn on the same bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.ranking import interpolated_quantiles


def histogram(values: DataFrame, value: str, shared_by: Sequence[str], split_by: str,
              splits: DataFrame | None = None, keys_bound: int | None = None,
              count_name: str = "users") -> DataFrame:
    """Bin counts of non-NULL ``value`` per ``shared_by`` key, ``split_by`` series and bin.

    Bins are shared by all series of a key: from the pooled n values with
    range R the width is the smaller of Sturges' R / (log2 n + 1) and
    Freedman-Diaconis' 2 IQR n^(-1/3) (Sturges alone when the IQR is 0), so
    that k = max(1, ceil(R / h)) bins of width R / k cover the range; a value
    goes to bin floor((v - min) k / R) and the maximum to the last bin.  When
    R is 0 there is one bin with lower = upper = min.  Every series listed in
    ``splits`` (default: those present) gets every bin, empty ones included;
    the count column is named ``count_name``.
    The quartiles come from the distributed order statistics, so no key's
    values are ever gathered in one place.
    """
    keys = list(shared_by)
    present = values.where(F.col(value).isNotNull()).select(*keys, split_by, F.col(value).cast("double").alias("v"))
    quart = interpolated_quantiles(present, keys, "v", [0.25, 0.75], keys_bound=keys_bound)
    pooled = present.groupBy(*keys).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    r = F.col("hi") - F.col("lo")
    sturges = r / (F.log2(F.col("n").cast("double")) + 1.0)
    iqr = F.col("q_1") - F.col("q_0")
    fd = 2.0 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = (pooled.join(quart, keys, "left")
            .withColumn("k", F.when(r > 0, F.greatest(F.lit(1), F.ceil(r / width).cast("int"))).otherwise(F.lit(1)))
            .select(*keys, "lo", "hi", "k"))
    if splits is None:
        splits = present.select(*keys, split_by).distinct()
    grid = (bins.join(splits, keys)
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("k") - 1))))
    span = F.col("hi") - F.col("lo")
    edges = grid.select(
        *keys, split_by, "bin",
        F.when(span > 0, F.col("lo") + F.col("bin") * (span / F.col("k"))).otherwise(F.col("lo")).alias("lower"),
        F.when(span > 0, F.col("lo") + (F.col("bin") + 1) * (span / F.col("k"))).otherwise(F.col("lo")).alias("upper"))
    placed = (present.join(F.broadcast(bins) if keys_bound is not None else bins, keys)
              .withColumn("bin", F.when(F.col("hi") > F.col("lo"), F.least(
                  F.col("k") - 1, F.floor((F.col("v") - F.col("lo")) * F.col("k") / (F.col("hi") - F.col("lo"))).cast("int")))
                  .otherwise(F.lit(0)))
              .groupBy(*keys, split_by, "bin").agg(F.count("*").alias("_n")))
    return (edges.join(placed, [*keys, split_by, "bin"], "left")
            .select(*keys, split_by, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce("_n", F.lit(0)).cast("long").alias(count_name)))


def ctr_histogram(users: DataFrame, experiments: DataFrame, experiments_bound: int | None = None) -> DataFrame:
    """User CTR of both groups of each experiment on shared bins (``users`` counts rows per bin)."""
    compared = experiments.select("experiment_id", F.explode(F.array_distinct(
        F.array("group_a", "group_b"))).alias("exp_group"))
    with_values = users.join(experiments.select("experiment_id"), "experiment_id", "left_semi")
    return histogram(with_values, "ctr", ["experiment_id"], "exp_group",
                     splits=compared.join(with_values.where(F.col("ctr").isNotNull())
                                          .select("experiment_id").distinct(), "experiment_id", "left_semi"),
                     keys_bound=experiments_bound)
