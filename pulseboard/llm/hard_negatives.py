"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a true match.

Scores are exact inner products of integers.  They come from float32 matrix
products modulo a few small primes, each too small to round, and are put
together by the Chinese remainder theorem.  Anchors meet all rows block by
block; every block keeps its best for each anchor, and those are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.storage import ensure_lineage_checkpoints

SCALE = 256
#: Greatest size of a scaled component; rows beyond it take no part, as their scores might not fit 64 bits.
LARGEST = 2**24
#: Vector components that a task holds of either side.
BLOCK = 1_000_000
#: Scores that are reconstructed at once.
SLICE = 4_000_000
#: A negative scores from 30 to 90 percent of the positive.
WINDOW = (30, 90)

PAIR = "anchor_id long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def moduli(width: int, bound: int) -> list[int]:
    """Primes whose residue products of ``width`` terms are exact in float32 and that tell scores up to ``bound`` apart."""
    top = int(2 * (2**24 / max(width, 1)) ** 0.5)
    found, product, candidate = [], 1, min(top, 4096)
    while product <= 2 * bound + 1:
        while any(candidate % i == 0 for i in range(2, int(candidate**0.5) + 1)):
            candidate -= 1
        if candidate < 3:
            raise ValueError(f"vectors of {width} components are too long for exact scores up to {bound}")
        found.append(candidate)
        product *= candidate
        candidate -= 1
    return found


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, in float32, from minus half of the prime to half of it."""
    return [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices given by their residues, as exact signed 64-bit integers."""
    digits: list[np.ndarray] = []
    for p, a, b in zip(primes, left, right):
        digit = (a @ b.T).astype(np.int32) % p
        for former, q in zip(digits, primes):  # mixed radix: each residue less what the former digits say of it
            digit = (digit - former) * pow(q, -1, p) % p
        digits.append(digit)
    value, weight = np.zeros(digits[0].shape, dtype=np.int64), 1
    for p, digit in zip(primes, digits):
        value += digit * np.int64(weight)
        weight *= p
    value[value > weight // 2] -= weight
    return value


def _best(scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` highest scores, ties by smaller id."""
    if len(scores) > wanted:
        edge = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
        at = np.flatnonzero(scores >= edge)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:wanted]]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each anchor, its place and the scores of all rows."""
    width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max(), 1)
    left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    primes = moduli(width, width * int(np.abs(left).max()) * int(np.abs(right).max()))
    left, right, step = residues(left, primes), residues(right, primes), max(1, SLICE // len(rows))
    for at in range(0, len(anchors), step):
        yield from enumerate(exact_products([a[at:at + step] for a in left], right, primes), at)


def scaled_rows(vectors: DataFrame, label: Column) -> DataFrame:
    """``vec_id, label, vector`` with whole-number components, of all rows that take part.

    Of rows that share an id the least one stays.
    """
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and label is not null and vector is not null and "
        f"forall(vector, x -> x is not null and not isnan(x) and abs(x) * {SCALE} < {LARGEST})")
    whole = known.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _meet(anchors: DataFrame, rows: DataFrame, blocks: int, chunks: int, keys: list[str]) -> tuple:
    """Both sides grouped so that every chunk of anchors meets every block of rows once."""
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    asked = anchors.withColumn("_chunk", F.pmod(F.xxhash64("anchor_id"), F.lit(chunks)).cast("int")).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return tuple(side.groupBy(*keys, "_chunk", "_block") for side in (asked, dealt))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column | None = None, positives: int = 5,
                        negatives: int = 10) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``label`` may replace the last.
    Components are scaled and rounded down.  The positives of an anchor are
    its highest scoring other rows with the same label, its negatives the
    highest with another label whose score lies in ``WINDOW`` percent of the
    positive's; ties go to the smaller id.  Rows with a null label, a null
    vector or a null, non-finite or huge component take no part; a shorter
    vector counts as ending in zeros.  An empty table gives an empty one.
    """
    ensure_lineage_checkpoints(vectors.sparkSession)
    rows = scaled_rows(vectors, F.col("label") if label is None else label).checkpoint()
    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, chunks = (count * width // BLOCK + 1 for count in (total, anchors.count()))

    def find_positives(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked) and len(block):
            ids, own = block["vec_id"].to_numpy(), asked["anchor_id"].to_numpy()
            for at, scores in _scored(asked, block):
                others = np.flatnonzero(ids != own[at])
                best = others[_best(scores[others], ids[others], positives)]
                found.append(pd.DataFrame({"anchor_id": own[at], "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found)

    asked, dealt = _meet(anchors, rows, blocks, chunks, ["label"])
    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id")
    matches = (asked.cogroup(dealt).applyInPandas(find_positives, PAIR).withColumn("_place", F.row_number().over(best))
               .where(F.col("_place") <= positives).groupBy("anchor_id")
               .agg(F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")))

    def find_negatives(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({name.split()[0]: [] for name in MINED.split(", ")}, dtype="int64")]
        if len(asked) and len(block):
            ids, labels, own = block["vec_id"].to_numpy(), block["label"].to_numpy(), asked["label"].to_numpy()
            for at, scores in _scored(asked, block):
                anchor, _, _, positive_ids, positive_scores = (asked[c].iloc[at] for c in _ASKED)
                # The windows' outer ends first, then each window among what is left.
                ends = [(-(-WINDOW[0] * s // 100), WINDOW[1] * s // 100) for s in map(int, positive_scores)]
                near = np.flatnonzero((labels != own[at]) & (scores >= min(a for a, _ in ends))
                                      & (scores <= max(b for _, b in ends)))
                for positive, score, (low, high) in zip(positive_ids, positive_scores, ends):
                    inside = near[(scores[near] >= low) & (scores[near] <= high)]
                    chosen = inside[_best(scores[inside], ids[inside], negatives)]
                    found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": positive, "positive_score": score,
                                               "vec_id": ids[chosen], "score": scores[chosen]}))
        return pd.concat(found)

    matched = anchors.join(matches, "anchor_id").select(*(F.col(c).alias(c) for c in _ASKED))
    asked, dealt = _meet(matched, rows, blocks, chunks, [])
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return (asked.cogroup(dealt).applyInPandas(find_negatives, MINED).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


_ASKED = ["anchor_id", "label", "vector", "positive_ids", "positive_scores"]
