"""Packing of tokenized documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence.  The histogram of the
pieces' lengths is packed shortest pack first: lengths are placed longest
first, each into the packs with the most room.  That works on counts, so its
cost depends on the sequence length alone, and its plan is joined back to the
pieces by their rank among those of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.byte_tokens import byte_tokenizer
from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.sources.storage import ensure_lineage_checkpoints

CAPACITY = 1024
END_OF_DOCUMENT = 0
#: Documents whose ids are held at once.
TOGETHER = 500
#: Largest table of first ranks, with a row for each task and length, that is shipped to every task.
RANKS_BROADCAST_ROWS = 500_000

PIECES = "doc_id long, start long, length long, ids array<int>, doc_tokens long, part int, nth long"
PLAN = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """A row for each piece of each document: its place in the document, length and token ids.

    ``part`` names the task that cut it, ``nth`` counts the task's earlier pieces of the same length.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, cut = TaskContext.get().partitionId(), Counter()
        for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, whole.num_rows, TOGETHER)):
            rows, kept = [], []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), byte_tokenizer(tokenizer_path).encode_all(texts)):
                kept += [ids, [END_OF_DOCUMENT]]
                size = len(ids) + 1
                rows += [(doc_id, at, min(capacity, size - at), size) for at in range(0, size, capacity)]
            doc_ids, starts, lengths, sizes = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 4))
            ends, places = np.cumsum([0, *lengths.to_numpy()]).astype(np.int32), []
            for length in lengths.to_pylist():
                places.append(cut[length])
                cut[length] += 1
            tokens = np.concatenate(kept).astype(np.int32) if kept else np.empty(0, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, starts, lengths, pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)), sizes,
                 pa.array(np.full(len(places), part, dtype=np.int32)), pa.array(places, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "part", "nth"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pieces, PIECES)


def plan_packs(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first rank, last rank, first sequence, offset)``.

    The pieces with these ranks go to consecutive sequences at the same offset.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    open_packs: dict[int, list[tuple[int, int]]] = {}  # by filled length: (first sequence, how many)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            filled = min(open_packs, default=capacity)
            if filled + length > capacity:
                filled, first, packs = 0, sequences, left
                sequences += packs
            else:
                first, packs = open_packs[filled].pop()
                if not open_packs[filled]:
                    del open_packs[filled]
            used = min(packs, left)
            plan.append((length, rank, rank + used - 1, first, filled))
            if used < packs:
                open_packs.setdefault(filled, []).append((first + used, packs - used))
            if filled + length < capacity:
                open_packs.setdefault(filled + length, []).append((first, used))
            rank, left = rank + used, left - used
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``docs (doc_id, text)`` with their ``ids`` and the ``sequence_id`` and ``offset`` each is put at.

    The ids of a sequence's pieces, by offset, are the training sequence.
    A null or empty text is one piece with the ending id.  Rows with a null or
    a repeated doc_id are packed like any others.  An empty table gives an
    empty one.
    """
    spark = docs.sparkSession
    ensure_lineage_checkpoints(spark)
    pieces = cut_into_pieces(docs, tokenizer_path, capacity).checkpoint()
    # Ranks within a length follow from the tasks' counts, so the ids stay where they were cut.
    counts = pieces.groupBy("part", "length").count().checkpoint()
    # At most `capacity` lengths, whatever the input.
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packs(histogram, capacity), PLAN)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = (pieces.join(broadcast_if_small(begins, RANKS_BROADCAST_ROWS), ["part", "length"])
              .withColumn("_rank", F.col("nth") + F.col("_before")))
    # The plan has a few rows for each possible length.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                         & F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))).drop(plan["length"])
    return placed.select("doc_id", "start", "length", "ids", "doc_tokens",
                         (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset")
