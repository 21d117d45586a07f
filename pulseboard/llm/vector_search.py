"""Nearest neighbours by cosine, through a tree of clusters.

A hierarchy of k-means clusters is fitted on a bounded sample; every vector is
put into its leaf.  A query visits leaves best bin first: a priority queue
holds the branches passed by, nearest centre first.  How many leaves that
takes is measured on some of the queries, whose true neighbours come from a
scan of all vectors, and widened until the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.storage import ensure_lineage_checkpoints

BRANCHES = 8
#: Vectors that the tree is fitted on, about, and the fewest that a node is split for.
SAMPLE = 20_000
LEAST_SPLIT = 160
#: Queries whose true neighbours are found by a full scan, and the recall they must reach.
CALIBRATION = 100
RECALL = 0.97
#: Vectors of one leaf that a task compares at once, about.
BLOCK = 20_000


class ClusterTree:
    """Nodes with their children's centres; leaves are numbered."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.nodes: list[tuple[np.ndarray, list[int]] | int] = []
        self.leaves = 0
        self._split(sample, np.random.default_rng(seed))

    def _split(self, points: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.nodes)
        self.nodes.append(0)
        if len(points) >= LEAST_SPLIT:
            centres = points[rng.choice(len(points), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = np.argmax(points @ centres.T, axis=1)
                sums = np.array([points[nearest == i].sum(axis=0) for i in range(BRANCHES)])
                lengths = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
            nearest = np.argmax(points @ centres.T, axis=1)
            if np.bincount(nearest).max() < len(points):  # else all points are alike
                self.nodes[node] = (centres, [self._split(points[nearest == i], rng) for i in range(BRANCHES)])
                return node
        self.nodes[node] = self.leaves
        self.leaves += 1
        return node

    def visit(self, vector: np.ndarray, count: int, held: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``count`` leaves, best bin first, and more until they have ``least`` of the vectors ``held``."""
        queue, found = [(-1.0, 0)], []
        while queue and (len(found) < count or held and sum(held.get(leaf, 0) for leaf in found) < least):
            node = self.nodes[heapq.heappop(queue)[1]]
            if isinstance(node, int):
                found.append(node)
                continue
            for near, child in zip(node[0] @ vector, node[1]):
                heapq.heappush(queue, (-float(near), child))
        return found


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    matrix = np.stack([np.asarray(x, dtype=np.float64) for x in vectors])
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, wanted: int) -> pd.DataFrame:
    """The best ``wanted`` rows for each query; scores are summed alike for all rows, so that equals tie."""
    out = []
    asked, held = _unit(queries["vector"]), _unit(rows["vector"])
    for start in range(0, len(asked), 256):
        near = asked[start:start + 256] @ held.T
        edge = np.partition(near, -wanted, axis=1)[:, -wanted] if near.shape[1] > wanted else near.min(axis=1)
        which, row = np.nonzero(near >= edge[:, None] - 1e-9)
        score = (asked[start + which] * held[row]).sum(axis=1)
        out.append(pd.DataFrame({"query": queries["query"].to_numpy()[start + which],
                                 "set": rows["set"].to_numpy()[row], "score": score}))
    found = pd.concat(out).sort_values(["query", "score", "set"], ascending=[True, False, True])
    return found.groupby("query").head(wanted)


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, wanted: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest other rows for each query.

    ``vectors`` has ``vec_id`` and ``embedding``.  Null and zero vectors, those
    with null or non-finite parts, and rows without an id take no part.  Equal
    vectors are searched as one and stand for their smallest ids, which are all
    that can be among the nearest; ties go to the smaller vec_id.  A repeated
    vec_id counts as one row for each different vector.
    """
    spark = vectors.sparkSession
    ensure_lineage_checkpoints(spark)
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")
                           .alias("vector"), is_query.alias("asks")).where(
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    sound = sound.withColumn("set", F.xxhash64("vector")).checkpoint()
    order = Window.partitionBy("set").orderBy("vec_id")
    members = (sound.select("set", "vec_id").distinct().withColumn("_place", F.row_number().over(order))
               .where(F.col("_place") <= wanted + 1).select("set", "vec_id"))
    distinct = sound.groupBy("set").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks")).checkpoint()
    total = distinct.count()
    result = "query long, set long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    taken = distinct.where(F.pmod(F.xxhash64(F.lit(1), "set"), F.lit(1 << 30)) < F.lit((1 << 30) * SAMPLE // total))
    tree = ClusterTree(_unit(taken.select("vector").toPandas()["vector"])
                       if taken.limit(1).count() else np.empty((0, 1)))
    shared = spark.sparkContext.broadcast(tree)

    # True neighbours of a few queries, each task keeping its own best.
    trial = distinct.where("asks").orderBy(F.xxhash64(F.lit(2), "set")).limit(CALIBRATION).select(
        F.col("set").alias("query"), "vector").toPandas()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(trial):
                found = _nearest(trial, batch, wanted + 1)
                found["leaf"] = found["set"].map(dict(zip(batch["set"], _leaves(shared.value, batch["vector"]))))
                yield found

    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "set")
    truth = (distinct.select("set", "vector").mapInPandas(scan, result + ", leaf int")
             .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= wanted + 1).toPandas())
    visits = 1
    if len(truth):
        paths = {query: tree.visit(vector, tree.leaves) for query, vector in zip(trial["query"], _unit(trial["vector"]))}
        needed = np.sort([paths[query].index(leaf) + 1 for query, leaf in zip(truth["query"], truth["leaf"])])
        visits = int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=_leaves(shared.value, batch["vector"]) if len(batch) else 0)

    placed = distinct.select("set", "vector").mapInPandas(place, "set long, vector array<double>, leaf int")
    # A count for each leaf of the tree, which a sample of fixed size bounds.
    held = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().collect()}

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = [shared.value.visit(x, visits, held, wanted + 1) for x in _unit(batch["vector"])] if len(batch) else []
            yield batch.assign(leaf=pd.Series(paths, index=batch.index, dtype=object)).explode("leaf").astype({"leaf": int})

    asked = distinct.where("asks").select(F.col("set").alias("query"), "vector").mapInPandas(
        route, "query long, vector array<double>, leaf int")
    blocks = max(1, total // (max(tree.leaves, 1) * BLOCK)) * 4
    placed = placed.withColumn("block", F.pmod("set", F.lit(blocks)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query": [], "set": [], "score": []})
        return _nearest(queries, rows, wanted + 1)

    found = (asked.groupBy("leaf", "block").cogroup(placed.groupBy("leaf", "block")).applyInPandas(compare, result)
             .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= wanted + 1).drop("_place"))
    queries = sound.where("asks").select(F.col("set").alias("query"), F.col("vec_id").alias("query_id")).distinct()
    rank = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.join(members, "set").withColumn("_place", F.row_number().over(
        Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id"))).where(F.col("_place") <= wanted + 1)
        .join(queries, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score"))


def _leaves(tree: ClusterTree, vectors: pd.Series) -> np.ndarray:
    """The leaf of each vector: down the nearest centres."""
    points = _unit(vectors)
    out, waiting = np.zeros(len(points), dtype=np.int32), [(0, np.arange(len(points)))]
    while waiting:
        at, rows = waiting.pop()
        node = tree.nodes[at]
        if isinstance(node, int):
            out[rows] = node
        elif len(rows):
            nearest = np.argmax(points[rows] @ node[0].T, axis=1)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(node[1])]
    return out
