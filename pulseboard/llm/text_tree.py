"""Fingerprints of texts that show whether and where two texts differ.

A fingerprint is a Merkle tree over the lines (paragraphs) of a text and the
sections between its blank lines.  Its root tests equality; where roots
differ, the branches that differ lead to the edited paragraphs.  A paragraph
also carries short marks of its phrases, so that fingerprints alone tell how
much two texts have in common.  Written out it reads
``root/section.paragraph:marks.paragraph:marks/section...``, in hex digits.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases end before a word that begins with one of these letters, so an insertion moves the nearest ends only.
PHRASE = re.compile(r".{16,80}?(?=\s[a-i])|.{1,80}", re.DOTALL)
MARK_DIGITS = 6
#: Neighbouring documents that are sent together, about, and the most such groups.
TOGETHER = 1000
MOST_GROUPS = 100_000

PAIRS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")


def _digest(data: bytes, kind: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16, person=kind).digest()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; a null counts as an empty one."""
    sections, written, paragraphs, leaves = [], [], [], []
    lines = (text or "").split("\n")
    for at, line in enumerate(lines, 1):
        paragraphs.append(_digest(line.encode(), b"paragraph"))
        phrases = "".join(f"{crc32(phrase[0].encode()) & 0xFFFFFF:06x}" for phrase in PHRASE.finditer(line))
        leaves.append(f".{paragraphs[-1].hex()[:8]}:{phrases}")
        if at == len(lines) or not line.strip():
            sections.append(_digest(b"".join(paragraphs), b"section"))
            written.append(f"/{sections[-1].hex()[:8]}{''.join(leaves)}")
            paragraphs, leaves = [], []
    return _digest(b"".join(sections), b"text").hex() + "".join(written)


def _paragraphs(tree: str) -> list[tuple[str, list[tuple[str, str]]]]:
    """Sections of a fingerprint with the digests and marks of their paragraphs."""
    sections = [section.split(".") for section in tree.split("/")[1:]]
    return [(digest, [tuple(leaf.split(":")) for leaf in leaves]) for digest, *leaves in sections]


def marks(tree: str) -> Counter:
    """How often each phrase mark occurs in a fingerprint."""
    found: Counter = Counter()
    for leaf in tree.split(":")[1:]:
        end = min((at for at in (leaf.find("."), leaf.find("/")) if at >= 0), default=len(leaf))
        found.update(leaf[at:at + MARK_DIGITS] for at in range(0, end, MARK_DIGITS))
    return found


def likeness(one: str, other: str, one_marks: Counter | None = None, other_marks: Counter | None = None) -> float:
    """Share of phrases that two fingerprints have in common: 1 for equal texts only, 0 for unlike ones."""
    if one.split("/", 1)[0] == other.split("/", 1)[0]:
        return 1.0
    a, b = one_marks or marks(one), other_marks or marks(other)
    total = a.total() + b.total()
    return 2 * (a & b).total() / (total + 1)


def edited_paragraphs(before: str, after: str) -> list[tuple[int, int]]:
    """``(section, paragraph)`` of what ``after`` has and ``before`` has not, both from 0.

    Only branches that differ are followed.
    """
    if before.split("/", 1)[0] == after.split("/", 1)[0]:
        return []
    old = _paragraphs(before)
    whole = Counter(digest for digest, _ in old)
    known = Counter(leaf for _, leaves in old for leaf, _ in leaves)
    edited = []
    for section, (digest, leaves) in enumerate(_paragraphs(after)):
        if whole[digest]:
            whole[digest] -= 1
            known.subtract(leaf for leaf, _ in leaves)
            continue
        for at, (leaf, _) in enumerate(leaves):
            if known[leaf] > 0:
                known[leaf] -= 1
            else:
                edited.append((section, at))
    return edited


def splice(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def next_to_each_other(docs: DataFrame) -> DataFrame:
    """``docs`` in groups of neighbours by doc_id: ``group, follows, doc_id, text``.

    Each group also holds the first document of the next group, marked
    ``follows``; the last one holds the first document of all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit(""))
                       .alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("_at"))
    total, first = docs.agg(F.count("*"), F.min("_at")).first()
    groups = max(1, min(total // TOGETHER, MOST_GROUPS))
    # Begins of the groups are ids of the table, at most MOST_GROUPS of them.
    shares = F.lit(np.arange(1, groups) / groups)
    begins = docs.agg(F.percentile_approx("_at", shares, 20 * groups)).first()[0] if groups > 1 else []
    starts = np.unique(np.array([*begins, *([first] if total else [])], dtype=np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        group = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        begins_group = starts[group] == ids.to_numpy()
        return pd.Series([[g, (g - 1) % len(starts)] if head else [g] for g, head in zip(group.tolist(), begins_group)],
                         dtype=object)

    return (docs.select("doc_id", "text", "_at", F.posexplode(places("_at")).alias("follows", "group"))
            .repartition("group").sortWithinPartitions("group", "follows", "_at", "text")
            .select("group", "follows", "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of their edited versions, and how alike they are.

    An edited text has its second half replaced by the beginning of the next
    document by ``doc_id`` (after the last one: the first).  ``near_edited``
    compares the fingerprints of a text and its edited version,
    ``near_next`` those of a text and the next one.  A null text counts as
    empty; rows without an id come first, rows that share one follow each other
    by text.  A single document is followed by itself.  An empty table gives
    an empty one.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # group, whether it came from the next group, doc_id, text, fingerprint, marks
        for batch in batches:
            rows = []
            for group, follows, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if before and before[:2] == (group, 1):
                    continue  # repeated ids: only the first document of the next group follows
                tree = fingerprint(text)
                here = (group, follows, doc_id, text, tree, marks(tree))
                if before and before[0] == group:
                    rows.append(_compare(before, here))
                before = here
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return next_to_each_other(docs).mapInArrow(walk, PAIRS)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                     ("near_next", pa.float64())])


def _compare(this: tuple, following: tuple) -> dict:
    _, _, doc_id, text, tree, own = this
    edited = splice(text, following[3])
    edited_tree = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": tree, "edited_fingerprint": edited_tree,
            "near_edited": likeness(tree, edited_tree, own), "near_next": likeness(tree, following[4], own, following[5])}
