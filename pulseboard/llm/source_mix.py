"""Mixing the sources of a corpus to target weights by repeating documents.

Words are summed by source, which gives every source its repetition rate;
a document is then taken ``floor(rate)`` times and once more with a
probability of what is left of the rate, decided by a hash of its id.  Every
source tries several seeds for that hash and keeps the one that brings it
nearest to its target, as single draws scatter in small sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.sources.storage import ensure_lineage_checkpoints

WORD = r"[^\x20\x09-\x0D]+"
#: No source is repeated more often than this.
MOST_REPEATS = 3
SEED = 20240607
#: Seeds that each source tries.
TRIES = 64
#: Most sources whose rates are shipped to every task.
SOURCES_BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sizes: DataFrame) -> DataFrame:
    """``sizes (source, source_size)`` with weights 1, 2, 3, 1, ... in order of source, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def target_sizes(weighted: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``weighted (source, source_size, weight)`` with ``target``: all words, shared by weight.

    A target stops at ``most_repeats`` times its source's size, and the rest is
    shared among the others by weight.  Sources that reach their limit are
    those with the smallest limit for their weight; in that order, the level at
    the first source below its limit is the one that it and all later ones share.  The table has one row
    for each source.
    """
    limit = F.col("source_size") * most_repeats
    everything = Window.partitionBy()
    order = Window.orderBy(limit / F.col("weight"), "source")
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    above = order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(below), F.lit(0)))
             / F.sum("weight").over(above))
    ranked = weighted.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < limit)
    shared = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    return (ranked.withColumn("target", F.when(F.col("source_size") == 0, 0.0).otherwise(
        F.least(limit.cast("double"), F.coalesce(shared * F.col("weight"), limit.cast("double")))))
        .drop("_level", "_open"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, source, ...)`` with the number of ``copies`` each is taken.

    New columns: ``size`` (words; null text: 0), ``source_size``, ``target`` and
    ``copies`` (0 to 3).  Null sources form one source.  Documents without words
    follow their source's rate.  Reruns agree, in any partitioning; repeated
    rows share their draw.  An empty table gives an empty one.
    """
    ensure_lineage_checkpoints(docs.sparkSession)
    sized = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = target_sizes(cycling_weights(totals)).select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = targets.withColumn("_whole", F.floor(rate)).withColumn("_part", rate - F.col("_whole")).checkpoint()

    def taken_once_more(seed: Column) -> Column:
        return F.pmod(F.xxhash64(seed, F.col("doc_id")), F.lit(1 << 53)) / F.lit(float(1 << 53)) < F.col("_part")

    def of_source(rates: DataFrame) -> DataFrame:
        return sized.join(broadcast_if_small(rates, SOURCES_BROADCAST_ROWS), sized["source"].eqNullSafe(rates["_source"]))

    wanted = F.first("target") - F.first("_whole") * F.first("source_size")
    tries = of_source(targets).groupBy("_source").agg(F.array_min(F.array(*(
        F.struct(F.abs(F.sum(F.when(taken_once_more(F.lit(SEED + i)), F.col("size")).otherwise(0)) - wanted),
                 F.lit(SEED + i).alias("seed")) for i in range(TRIES))))["seed"].alias("_seed"))
    seeded = targets.join(tries.withColumnRenamed("_source", "_tried"), F.col("_source").eqNullSafe(F.col("_tried")))
    return (of_source(seeded.checkpoint())
            .withColumn("copies", (F.col("_whole") + taken_once_more(F.col("_seed")).cast("int")).cast("int"))
            .select("_row", "doc_id", "size", "source_size", "target", "copies"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    mixed = mix_sources(docs).where("copies > 0")
    return (mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*"))
