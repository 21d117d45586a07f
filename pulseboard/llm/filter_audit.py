"""How text filters interact: what each removes in every order they can be applied in.

Five filters have 120 orders of five steps.  What happens to a document in
all 600 of them depends only on which filters it fails, so each such mask maps
to one big integer with a 64-bit field for each step.  Adding these integers
counts all steps at once; no count of rows outgrows its field.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.storage import ensure_lineage_checkpoints

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: a copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
FIELD = 64
#: Bytes of a text whose words are held at once.
BLOCK = 1 << 22

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def count_words(data: bytes) -> tuple[int, int]:
    """Words and distinct words of a text; long texts are read in blocks that end at white space."""
    if len(data) <= BLOCK:
        words = data.split()
        return len(words), len(set(words))
    count, at, seen = 0, 0, np.empty(0, dtype=np.int64)
    while at < len(data):
        space = _SPACE.search(data, at + BLOCK)
        end = space.start() if space else len(data)
        words = data[at:end].split()
        count, at = count + len(words), end
        seen = np.union1d(seen, np.fromiter(map(hash, words), dtype=np.int64, count=len(words)))
    return count, len(seen)


def failed_alone(text: str) -> int:
    """Mask of the filters A to D that a text fails."""
    data = text.encode()
    words, distinct = count_words(data)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((words < 200) | (100 * distinct < 50 * words) << 1 | (100 * capitals > 3 * len(text)) << 2
            | (_SYMBOL.search(data) is not None) << 3)


def mask_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask``: the filters that each document fails, one bit for each.

    ``part`` is the language, empty for a null; a null text counts as empty.  Of
    equal texts in the whole table those with the smallest doc_id pass filter
    E; a missing id counts as the greatest.
    """
    ensure_lineage_checkpoints(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()),
                 pa.array(map(failed_alone, texts), pa.int32())], ["doc_id", "part", "digest", "mask"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit(""))
                        .alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = (texts.mapInArrow(measure, "doc_id long, part string, digest binary, mask int")
            .withColumn("at", F.coalesce("doc_id", F.lit(2**63 - 1))).checkpoint())
    # The least id is found by combined minimums and joined by id too, so very many copies of a text are no single task's.
    first = rows.groupBy("digest").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    return rows.join(first, ["digest", "at"], "left").select(
        "doc_id", "part", F.when(F.col("first"), F.col("mask")).otherwise(F.col("mask") + COPY).alias("mask"))


@cache
def orders(filters: str = FILTERS) -> tuple[str, ...]:
    return tuple(map("".join, permutations(filters)))


@cache
def step_outcomes(mask: int, filters: str = FILTERS) -> tuple[int, int]:
    """Two packed integers with a field for each step of each order.

    In the first a field is 1 where a document with this mask is removed, in
    the second where it fails although an earlier step has removed it.
    """
    removed = redundant = 0
    for i, order in enumerate(orders(filters)):
        failing = [step for step, name in enumerate(order) if mask >> filters.index(name) & 1]
        for n, step in enumerate(failing):
            field = 1 << FIELD * (i * len(filters) + step)
            removed, redundant = (removed, redundant + field) if n else (removed + field, redundant)
    return removed, redundant


def unpack(packed: int, filters: str = FILTERS) -> np.ndarray:
    """The fields of a packed integer: a row for each order, a column for each step."""
    fields = len(orders(filters)) * len(filters)
    return np.frombuffer(packed.to_bytes(fields * FIELD // 8, "little"), dtype="<u8").astype(np.int64).reshape(
        -1, len(filters))


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    removed = redundant = good = toxic = 0
    for mask, n, n_good, n_toxic in zip(*(counts[c].tolist() for c in ["mask", "n", "good", "toxic"])):
        out, again = step_outcomes(mask)
        removed, redundant, good, toxic = removed + n * out, redundant + n * again, good + n_good * out, toxic + n_toxic * out
    removed, redundant, good, toxic = map(unpack, (removed, redundant, good, toxic))
    at = np.array([[FILTERS.index(name) for name in order] for order in orders()])
    only = np.array([counts.loc[counts["mask"] == 1 << i, "n"].sum() for i in range(len(FILTERS))], dtype=np.int64)
    shares = np.array([removed[at == i].sum() for i in range(len(FILTERS))], dtype=np.int64)
    return pd.DataFrame({
        "part": counts["part"].iloc[0], "filter_order": np.repeat(orders(), len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders())),
        "kept": (int(counts["n"].sum()) - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
        "redundant": redundant.ravel(), "unique_fails": only[at].ravel(), "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(), "shapley": shares[at].ravel()})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step: what the step keeps, removes and loses.

    ``redundant`` documents fail the step's filter but were removed before;
    ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are
    removed documents whose label says so; ``shapley`` is what the filter removes
    over all orders.  Rows that repeat count each time; several labels of one
    document count as one that has all their marks.  An empty table gives an
    empty one.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    # At most 32 rows for each part reach its task.
    counts = mask_failures(docs).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return counts.groupBy("part").applyInPandas(_audit_part, AUDIT)
