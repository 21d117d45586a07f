"""Join of near-duplicate texts: Jaccard similarity of word shingles over a threshold.

Signatures follow PartEnum.  The space of shingles is cut into partitions by
hash, separately for every band of set sizes.  Two sets with similarity of at
least ``t`` differ in at most ``(1 - t) / (1 + t)`` of their joint size, so
they agree on all partitions but that many, and it is enough that each set
signs its ``differences + 1`` best filled partitions: two similar sets share
one of these.  Very small sets sign their whole set and each subset that
leaves one shingle out instead, as partitions of so few shingles would say
little.  Candidates that share a signature are compared by short bit sketches,
which can only understate how much two sets differ, and then on their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.components import connected_components
from pulseboard.llm.shingles import mix, shingle_set
from pulseboard.sources.storage import store

#: Similarity at which two sets link, as a percentage; the bands below rest on it.
THRESHOLD_PERCENT = 80
WIDTH = 5
#: Sets of up to so many shingles sign subsets; larger ones sign partitions.
SMALL = 8
#: Partitions for each shingle of the smallest set of a band.
PARTITIONS_PER_SHINGLE = 0.65
#: 64-bit words of a sketch; each of its bits is the parity of the shingles that fall on it.
SKETCH_WORDS = 8
#: Members of a signature's group that are compared with all others, by round.
LAST = 2**31 - 1
PIVOT_ROUNDS = ((0, 1), (1, 16), (16, LAST))


def set_key(shingles: np.ndarray) -> int:
    """Signed 64-bit key of a set; 0 for the empty one."""
    if not len(shingles):
        return 0
    total = mix(np.array([np.add.reduce(mix(shingles)) + np.uint64(len(shingles))], dtype=np.uint64))
    return int(total.view(np.int64)[0]) or 1


def sketch(shingles: np.ndarray) -> list[int]:
    """Parities of the set over the bits; two sketches differ in at most as many bits as the sets in shingles."""
    bits = SKETCH_WORDS * 64
    filled = np.bincount((mix(shingles) >> np.uint64(23)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(filled.astype(np.uint8)).view(np.int64).tolist()


def _partition_signatures(shingles: np.ndarray, low: int, differences: int) -> np.ndarray:
    parts = max(round(PARTITIONS_PER_SHINGLE * low), 5 * low // 9 + 1)
    part = (mix(shingles + np.uint64(low)) >> np.uint64(11)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    filled, begins = np.unique(part[order], return_index=True)
    sums, counts = np.zeros(parts, dtype=np.uint64), np.zeros(parts, dtype=np.int64)
    sums[filled] = np.add.reduceat(mix(shingles)[order], begins)
    counts[filled] = np.diff(np.append(begins, len(part)))
    signatures = mix(sums + mix(np.arange(parts, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(low)))
    return signatures[np.lexsort((signatures, -counts))[:differences + 1]]


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of which any two sets with similarity 0.8 or more share one."""
    size, out = len(shingles), []
    if 4 <= size <= SMALL:
        hashes = mix(shingles)
        total = np.add.reduce(hashes)
        out.append(mix(np.append(total - hashes, total)))
    if size >= SMALL:
        low = 1 << (size.bit_length() - 1)
        out.append(_partition_signatures(shingles, low, size // 4))
        if low > SMALL and 4 * size < 5 * low:  # may link with the largest sets of the band below
            out.append(_partition_signatures(shingles, low // 2, (2 * size - 1) // 9))
    return np.concatenate(out).view(np.int64) if out else np.empty(0, dtype=np.int64)


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes | None]:
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for text in _texts(batch, "text"):
            shingles = shingle_set(text, WIDTH)
            sizes.append(len(shingles))
            keys.append(set_key(shingles))
            sketches.append(sketch(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "text_id", "n_shingles", "set_id", "sketch"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # copies within a task sign once
    for batch in batches:
        signed, keys, sizes = [], [], []

        def signed_rows() -> pa.RecordBatch:
            counts = [len(x) for x in signed]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(signed) if signed else np.empty(0, dtype=np.int64)),
                 pa.array(np.repeat(np.array(keys, dtype=np.int64), counts)),
                 pa.array(np.repeat(np.array(sizes, dtype=np.int32), counts))],
                ["signature", "set_id", "size"])

        waiting = 0
        for text in _texts(batch, "text"):
            shingles = shingle_set(text, WIDTH)
            key = set_key(shingles)
            if key in seen:
                continue
            seen.add(key)
            signed.append(signatures(shingles))
            keys.append(key)
            sizes.append(len(shingles))
            waiting += len(signed[-1])
            if waiting > 500_000:
                yield signed_rows()
                signed, keys, sizes, waiting = [], [], [], 0
        yield signed_rows()


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_key, last = None, np.empty(0, dtype=np.uint64)
    for batch in batches:
        a, b, keep = batch.column("a").to_pylist(), batch.column("b").to_pylist(), []
        for key, left, right in zip(a, _texts(batch, "text_a"), _texts(batch, "text_b")):
            if key != last_key:
                last_key, last = key, shingle_set(left, WIDTH)
            other = shingle_set(right, WIDTH)
            common = len(np.intersect1d(last, other, assume_unique=True))
            keep.append(100 * common >= THRESHOLD_PERCENT * (len(last) + len(other) - common))
        chosen = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a").filter(chosen), batch.column("b").filter(chosen)], ["a", "b"])


def _may_link(size: Column, other_size: Column, bits: Column, other_bits: Column) -> Column:
    """False for sets that differ in size or sketch by more than similar ones can."""
    differing = sum((F.bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return ((100 * F.least(size, other_size) >= THRESHOLD_PERCENT * F.greatest(size, other_size))
            & ((100 + THRESHOLD_PERCENT) * differing <= (100 - THRESHOLD_PERCENT) * (size + other_size)))


def _text_id() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text)``.

    Documents link when their sets of five-word shingles have a similarity of
    0.8 or more; the component is the smallest doc_id reachable by links.
    Texts without words (null, empty, white space) link with nothing, not even
    each other.  Rows without a doc_id are returned with a null component and
    take no part.  Repeated rows link like any two copies.

    Copies are one node of the graph, whatever their number.  Within a group
    that shares a signature, a few members are compared with all others
    first; further pairs are compared only between texts that no link has
    joined by then, so a large group of near copies costs about one comparison
    for each member, and no link between components is lost.
    """
    return _link(docs).select("doc_id", "n_shingles", "component_id")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels (node, component)`` after further links ``(a, b)``, which join components as a whole."""
    for end in ("a", "b"):
        known = labels.select(F.col("node").alias(end), F.col("component").alias("_component"))
        links = links.join(known, end, "left").withColumn(end, F.coalesce("_component", end)).drop("_component")
    merged = store(connected_components(links))
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("_into"))
    return store(labels.join(moved, "component", "left").select("node", F.coalesce("_into", "component").alias("component"))
                 .unionByName(merged.join(labels, "node", "left_anti")))


def _open_groups(groups: DataFrame, labels: DataFrame, rank: int) -> DataFrame:
    """The ``groups`` that go beyond ``rank`` and lie in several components, with the largest of these as ``main``.

    Only these have pairs left to compare.
    """
    parts = (groups.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .groupBy("signature", F.coalesce("component", "set_id").alias("part"))
             .agg(F.count("*").alias("members"), F.max("rank").alias("top")))
    signatures = (parts.groupBy("signature")
                  .agg(F.count("*").alias("parts"), F.max("top").alias("top"), F.max(F.struct("members", "part")).alias("most"))
                  .where((F.col("parts") > 1) & (F.col("top") > rank)).select("signature", F.col("most.part").alias("main")))
    return store(groups.select("signature", "set_id", "size", "rank").join(signatures, "signature"))


def _link(docs: DataFrame) -> DataFrame:
    """The same with ``text_id`` and ``component``, which tell rows apart that share a doc_id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       _text_id().alias("text_id"))
    sets = store(docs.mapInArrow(_describe, "doc_id long, text_id long, n_shingles long, set_id long, sketch array<long>"))
    known = sets.where("set_id <> 0 and doc_id is not null")
    owners = known.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id")).alias("_one")).select("set_id", "_one.*")
    sketches = known.groupBy("set_id").agg(F.first("sketch").alias("sketch"))

    rows = docs.where("doc_id is not null").select("text").mapInArrow(_sign, "signature long, set_id long, size int")
    by_signature = Window.partitionBy("signature")
    groups = store(rows.withColumn("first", F.min("set_id").over(by_signature))
                   .withColumn("last", F.max("set_id").over(by_signature)).where("first < last")
                   .select("signature", "set_id", "size").distinct()
                   .withColumn("rank", F.row_number().over(by_signature.orderBy("set_id")) - 1))

    involved = groups.select("set_id").distinct().join(owners, "set_id")
    texts = (store(docs.join(involved, ["doc_id", "text_id"]).groupBy("set_id").agg(F.min("text").alias("text")))
             if groups.limit(1).count() else None)
    labels = None
    for low, high in PIVOT_ROUNDS if texts is not None else ():
        if labels is not None:
            groups = _open_groups(groups, labels, low)
            if groups.isEmpty():
                break
        described = sketches.withColumn("component", F.col("set_id")) if labels is None else (
            sketches.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
        members = groups.join(described, "set_id")
        if labels is not None and high == LAST:
            # Of two members in different components one is outside the largest, so its own need not be pivots:
            # a large group of near copies with a few strays would take the square of its size.
            members = members.withColumn("rank", F.when((F.col("rank") >= low) & (F.col("component") == F.col("main")), LAST)
                                         .otherwise(F.col("rank")))
        pivots = members.where((F.col("rank") >= low) & (F.col("rank") < high)).select(
            "signature", F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("rank").alias("rank_a"),
            F.col("component").alias("component_a"), F.col("sketch").alias("sketch_a"))
        pairs = (members.join(pivots, (members["signature"] == pivots["signature"])
                              & F.expr("rank > rank_a and component <> component_a")
                              & _may_link(F.col("size"), F.col("size_a"), F.col("sketch"), F.col("sketch_a")))
                 .select("a", F.col("set_id").alias("b")).distinct())
        found = store(pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
                      .mapInArrow(_verify, "a long, b long"))
        if labels is None:
            labels = connected_components(found)
        elif not found.isEmpty():
            labels = _merge(labels, found)

    if labels is None:
        nodes = owners.select("set_id", F.col("set_id").alias("component"), F.col("doc_id").alias("component_id"))
    else:
        nodes = owners.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
        smallest = nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        nodes = nodes.join(smallest, "component").select("set_id", "component", "component_id")
    return (sets.join(nodes, "set_id", "left")
            .select("doc_id", "text_id", "n_shingles", "component",
                    F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: each component keeps its smallest doc_id.

    Of repeated rows with that doc_id one stays for each component.  Rows
    without a doc_id stay.
    All columns are returned unchanged.
    """
    kept = (_link(docs).where("doc_id = component_id").groupBy("doc_id", "component")
            .agg(F.min("text_id").alias("_text_id")).select(F.col("doc_id").alias("_kept"), "_text_id"))
    own = max(docs.columns, key=len) + "_"  # longer than any column's name, so none of them
    named = docs.where("doc_id is not null").withColumn(own, _text_id())
    stays = named.join(kept, (named["doc_id"] == kept["_kept"]) & (named[own] == kept["_text_id"]), "left_semi")
    return stays.dropDuplicates(["doc_id", own]).drop(own).unionByName(docs.where("doc_id is null"))
