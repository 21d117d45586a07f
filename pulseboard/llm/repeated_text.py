"""Removal of long passages that occur more than once in a corpus.

A byte goes if any string of 200 bytes that covers it starts anywhere else.
Each text is represented by anchors: places whose following 116 bytes have the
least hash of a stretch.  Every string of 200 bytes holds an anchor, and equal
strings hold the same one at the same place, so strings need comparing only
around equal anchors.  Where the surroundings of two anchors are equal as a
whole, all strings there are; the surroundings of the others are sorted as
suffixes: on their first bytes, a few at a time with single ones put aside at
each step, and those that still agree on a fingerprint of all the rest.  An
anchor with too many different surroundings for one task has its strings
counted by fingerprint instead, which shares them out over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.shingles import BASE, INVERSE, mix, powers
from pulseboard.sources.storage import ensure_lineage_checkpoints, store

LENGTH = 200
#: Long enough that few texts share one without sharing a passage.
ANCHOR = 116
#: Strings of LENGTH bytes that hold a given anchor.
REACH = LENGTH - ANCHOR
#: Depth in bytes to which suffixes are sorted step by step.
SHALLOW = 32
#: Suffixes sorted at once.
BLOCK = 1_000_000
#: Different surroundings of one anchor that one task compares; those of others are counted by fingerprint.
COMPARED_TOGETHER = 1000
#: Surroundings, of one or more anchors, that are handled at once.
PIECES = 4000

_bytes = np.random.Generator(np.random.PCG64(8)).integers(1, 2**64 - 1, size=256, dtype=np.uint64)


def _sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_bytes[data] * powers(BASE, len(data)), out=out[1:])
    return out


def _fingerprints(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[begins]) * powers(INVERSE, len(sums))[begins])


def _extreme(values: np.ndarray, width: int, of: np.ufunc, fill: int) -> np.ndarray:
    """Least or greatest value of every run of ``width`` values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, fill, dtype=values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    forward = of.accumulate(grid, axis=1).ravel()
    backward = of.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return of(backward[:count], forward[width - 1:width - 1 + count])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and hashes of the surroundings of a text's anchors."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < LENGTH:
        return (np.empty(0, dtype=np.int64), *[np.empty(0, dtype=np.uint64)] * 2)
    sums = _sums(data)
    begins = np.arange(len(data) - ANCHOR + 1)
    hashes = _fingerprints(sums, begins, begins + ANCHOR)
    least = _extreme(hashes, REACH + 1, np.minimum, 2**64 - 1)
    edge = np.zeros(REACH, dtype=np.uint64)
    at = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), REACH + 1, np.maximum, 0) == hashes)
    left, right = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data))
    around = mix(_fingerprints(sums, left, right) + ((at - left) * 1024 + right - at).astype(np.uint64))
    return at, hashes[at], around


def repeated_windows(texts: list[bytes], lefts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the 200-byte strings in each text that another of its group holds at the same place.

    ``lefts`` are the places of the anchors, which all these strings hold: what
    they cover together reaches from the first to the end of the last.  A text
    without such strings has a first start after the last one.
    """
    data = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    words = np.zeros(len(data) - 7, dtype=np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | data[i:len(data) - 7 + i]
    sums = _sums(data)
    first, last = sizes.copy(), np.full(len(texts), -1)
    together = max(1, BLOCK // len(texts))
    for low in range(0, REACH + 1, together):
        before = np.arange(low, min(low + together, REACH + 1))  # bytes between the string's start and the anchor
        begins = lefts[:, None] - before[None, :]
        which, column = np.nonzero((begins >= 0) & (begins + LENGTH <= sizes[:, None]))
        start = offsets[which] + begins[which, column]
        group = (groups[which] * (REACH + 1) + before[column]).astype(np.uint64)
        for depth in range(0, SHALLOW + 1, 8):
            if depth < SHALLOW:
                key = words[start + depth]
            else:
                key = _fingerprints(sums, start + SHALLOW, start + LENGTH)
            order = np.lexsort((key, group))
            new = np.ones(len(order) + 1, dtype=bool)
            new[1:-1] = (np.diff(group[order]) != 0) | (np.diff(key[order]) != 0)
            shared = ~(new[:-1] & new[1:])  # alone since this depth: settled
            group = np.cumsum(new[:-1])[shared].astype(np.uint64)
            start, which = start[order][shared], which[order][shared]
        np.minimum.at(first, which, start - offsets[which])
        np.maximum.at(last, which, start - offsets[which])
    return first, last


def _merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unions of the spans that touch."""
    if not len(begins):
        return begins, ends
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.append(True, begins[1:] > reach[:-1])
    return begins[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(begins) - 1)]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, parts = batch.column("key").to_pylist(), []
        for key, text in zip(keys, batch.column("text")):
            at, hashes, around = anchors(text.as_py() or b"")
            size = len(text.as_py() or b"")
            # The place and how far the surroundings reach on both sides, up to 255 bytes, in one number.
            place = (at << 16) + (np.minimum(at, REACH) << 8) + np.minimum(size - at, LENGTH)
            parts.append((hashes.view(np.int64), around.view(np.int64), np.full(len(at), key), place))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, dtype=np.int64)] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor", "around", "key", "place"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings; rows come sorted by anchor."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        anchor, key, at, begin = np.array([row[:4] for row in rows], dtype=np.int64).reshape(-1, 4).T
        if rows:
            groups = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
            first, last = repeated_windows([row[4] for row in rows], at - begin, groups)
            some = first <= last
            key, begin, end = key[some], (begin + first)[some], (begin + last)[some] + LENGTH
        else:
            end = begin
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (key, begin, end)], ["key", "begin", "end"])

    waiting: list[tuple] = []
    for batch in batches:
        for row in zip(*[batch.column(x).to_pylist() for x in ("anchor", "key", "at", "begin", "piece")]):
            if len(waiting) >= PIECES and waiting[-1][0] != row[0]:
                yield spans(waiting)
                waiting = []
            waiting.append(row)
    yield spans(waiting)


def _print_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A fingerprint of every 200-byte string that holds the anchor, and of its place around it."""
    for whole in batches:
        for low in range(0, whole.num_rows, PIECES):
            batch = whole.slice(low, PIECES)
            anchor, key, at, begin = (batch.column(x).to_numpy() for x in ("anchor", "key", "at", "begin"))
            texts = batch.column("piece").to_pylist()
            sizes = np.array([len(text) for text in texts])
            offsets = np.cumsum(sizes) - sizes
            begins = (at - begin)[:, None] - np.arange(REACH + 1)[None, :]
            which, before = np.nonzero((begins >= 0) & (begins + LENGTH <= sizes[:, None]))
            inside = begins[which, before]
            start = offsets[which] + inside
            prints = mix(_fingerprints(_sums(np.frombuffer(b"".join(texts), dtype=np.uint8)), start, start + LENGTH)
                         + before.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor[which], prints.view(np.int64), key[which], begin[which] + inside)],
                ["anchor", "print", "key", "begin"])


def _count_windows(pieces: DataFrame) -> DataFrame:
    """Spans of repeated strings around anchors of any number of surroundings."""
    windows = pieces.mapInArrow(_print_windows, "anchor long, print long, key long, begin long")
    repeated = (windows.groupBy("anchor", "print").count().where("count > 1")
                .select(F.bitwise_not("anchor").alias("_anchor"), F.bitwise_not("print").alias("_print")))
    # Strings that start within one length of each other leave no gap.
    return (windows.join(repeated, (F.bitwise_not("anchor") == F.col("_anchor"))
                         & (F.bitwise_not("print") == F.col("_print")), "left_semi")
            .groupBy("key", F.floor(F.col("begin") / LENGTH).alias("_stretch"))
            .agg(F.min("begin").alias("begin"), (F.max("begin") + LENGTH).alias("end")).drop("_stretch"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text = text or b""
            pairs = np.array([(x["begin"], x["end"]) for x in spans or []], dtype=np.int64).reshape(-1, 2)
            begins, ends = _merged(pairs[:, 0], pairs[:, 1])
            edges = [0, *np.column_stack([begins, ends]).ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) if rows else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x, t) for x, t in zip(columns, types)]],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs (doc_id, text)``.

    ``kept`` holds the remaining bytes.  Strings are judged on the texts as
    given, and matches do not cross texts.  A null text is empty; a text under
    200 bytes is kept whole.  A row that repeats another as a whole, id
    included, counts as an occurrence elsewhere.
    """
    ensure_lineage_checkpoints(docs.sparkSession)
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", text).alias("key"),
                       text.cast("binary").alias("text"))
    found = docs.mapInArrow(_find_anchors, "anchor long, around long, key long, place long")
    # Sums are combined before each shuffle, and joins can share out an anchor that very many texts hold.
    repeated = (found.groupBy("anchor").agg(F.count("*").alias("places"), F.min("around").alias("_least"),
                                            F.max("around").alias("_most"))
                .where("places > 1").select("anchor", (F.col("_least") < F.col("_most")).alias("differ"),
                                            (F.col("places") > COMPARED_TOGETHER).alias("many")))
    # Joined by the inverted key: on the sums' own key their side would not be shuffled, and only joins that
    # shuffle both sides are shared out.
    repeated = repeated.withColumn("_inverted", F.bitwise_not("anchor")).drop("anchor")
    shared = store(found.join(repeated, F.bitwise_not("anchor") == F.col("_inverted")).drop("_inverted"))
    at = F.shiftright("place", 16)
    shared = shared.withColumns({"at": at, "begin": at - F.shiftright("place", 8).bitwiseAND(255),
                                 "end": at + F.col("place").bitwiseAND(255)}).drop("place")
    kinds = store(shared.groupBy("anchor", "around")
             .agg(F.count("*").alias("copies"), F.max("differ").alias("differ"), F.max("many").alias("many"),
                  F.min(F.struct("key", "at", "begin", "end")).alias("one")))
    alike = kinds.where("copies > 1").select(F.bitwise_not("anchor").alias("_anchor"),
                                             F.bitwise_not("around").alias("_around"))
    whole = shared.join(alike, (F.bitwise_not("anchor") == F.col("_anchor"))
                        & (F.bitwise_not("around") == F.col("_around")), "left_semi").select("key", "begin", "end")
    crowded = (kinds.where("differ and many").groupBy("anchor").count().where(F.col("count") > COMPARED_TOGETHER)
               .select("anchor", F.lit(True).alias("crowded")).checkpoint())
    some_crowded = crowded.limit(1).count() > 0
    unlike = kinds.where("differ").select("anchor", "one.*")
    unlike = (unlike.join(crowded, "anchor", "left") if some_crowded else unlike.withColumn("crowded", F.lit(None)))
    unlike = unlike.groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "at", "begin", "end", F.col("crowded").isNotNull().alias("crowded"))).alias("parts"))
    pieces = docs.join(unlike, "key").select(
        "key", "text", F.explode("parts").alias("part")).select(
        "part.anchor", "key", "part.at", "part.begin", "part.crowded",
        F.substring(F.col("text"), F.col("part.begin").cast("int") + 1,
                    (F.col("part.end") - F.col("part.begin")).cast("int")).alias("piece"))
    partly = (pieces.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_compare, "key long, begin long, end long"))
    if some_crowded:
        partly = partly.unionByName(_count_windows(pieces.where("crowded")))
    spans = store(whole.unionByName(partly).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return docs.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
