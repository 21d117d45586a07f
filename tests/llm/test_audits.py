"""Fingerprints, the audit of filters and hard negatives against brute-force versions.

All texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import filter_audit, hard_negatives, text_tree

DOCS = "doc_id long, text string, lang string, source string, part int, digest string, follows int"


def made_up_texts() -> list[tuple]:
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeXé中") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    texts = [None, "", "\n\n", "a", "Ab # c", "same words " * 300, "SHOUTING " * 250, "same words " * 300]
    texts += [" ".join(rnd.choice(words) + rnd.choice(["", "", "\n", ".", "$"]) for _ in range(rnd.randint(1, 600)))
              for _ in range(40)]
    texts += texts[20:26]
    rnd.shuffle(texts)
    return [(3 * i - 20, text, rnd.choice(["en", "de", "", None]), "s", 1, "own", 2) for i, text in enumerate(texts)]


def test_fingerprints_tell_and_locate_edits():
    text = "\n".join([f"paragraph {i} tells of a thing and another thing" for i in range(6)] + ["", "last section", "end"])
    tree = text_tree.fingerprint(text)
    assert tree == text_tree.fingerprint(text) and text_tree.likeness(tree, tree) == 1
    edited = text_tree.fingerprint(text.replace("paragraph 3", "item 3").replace("end", "ending"))
    assert text_tree.edited_paragraphs(tree, edited) == [(0, 3), (1, 1)]
    assert 0.6 < text_tree.likeness(tree, edited) < 1
    trees = {text_tree.fingerprint(t) for t in ["", "\n", "\n\n", " ", "a", "a\n", "\na", "a b", "a  b", "a\nb", "a\n\nb"]}
    assert len(trees) == 11 and text_tree.fingerprint(None) == text_tree.fingerprint("")
    moved = text_tree.fingerprint("\n".join(reversed(text.split("\n"))))
    assert moved != tree and text_tree.likeness(tree, moved) < 1
    long = "word and another " * 200_000
    assert text_tree.likeness(text_tree.fingerprint(long), text_tree.fingerprint(long + "more")) > 0.99


@pytest.mark.parametrize("together", [4, 1000])
def test_every_document_is_compared_with_the_next(spark, monkeypatch, together):
    monkeypatch.setattr(text_tree, "TOGETHER", together)
    rows = made_up_texts()
    got = {r.doc_id: r for r in text_tree.compare_with_edits(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    texts = [(row[0], row[1] or "") for row in sorted(rows)]
    for (doc_id, text), (_, following) in zip(texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        edited, row = text[:len(text) - half] + following[:half], got[doc_id]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == text_tree.fingerprint(text)
        assert row.edited_fingerprint == text_tree.fingerprint(edited)
        assert (row.near_edited == 1) == (text == edited) and (row.near_next == 1) == (text == following)
        if len(text) > 500 and text != following and "same words" not in text:
            assert row.near_edited > 0.3 and row.near_edited > row.near_next


def test_fingerprints_of_odd_tables(spark):
    assert text_tree.compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0
    odd = [(None, "x"), (None, None), (5, "a"), (5, "a"), (5, "b")]
    got = text_tree.compare_with_edits(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 1), (5, 1), (5, 1), (5, 1)]
    alone = text_tree.compare_with_edits(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).collect()
    assert alone[0].near_next == 1 and alone[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()


def test_audit_counts_every_step_of_every_order(spark):
    rows = made_up_texts()
    labels = [(row[0], i % 2, i % 3 == 0 and 1 or None, 9) for i, row in enumerate(rows) if i % 4] + [(None, 1, 1, 9)]
    marks = {row[0]: row[1:3] for row in labels}
    seen, failing = set(), {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        words = text.split()
        conditions = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                      100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in text for c in "#$%&*|"), text in seen]
        failing[doc_id] = {name for name, fails in zip("ABCDE", conditions) if fails}
        seen.add(text)
    expected = {}
    for part in {row[2] or "" for row in rows}:
        members = [row[0] for row in rows if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                out = {d for d in left if name in failing[d]}
                redundant = sum(name in failing[d] for d in members) - len(out)
                left -= out
                expected[part, "".join(order), step] = [
                    len(left), len(out), redundant, sum(failing[d] == {name} for d in members),
                    sum(marks.get(d, (0, 0))[0] == 1 for d in out), sum(marks.get(d, (0, 0))[1] == 1 for d in out)]
    shares = {}
    for (part, order, step), values in expected.items():
        shares[part, order[step - 1]] = shares.get((part, order[step - 1]), 0) + values[1]
    audit = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part int"))
    got = {tuple(row[:3]): list(row[3:]) for row in audit.collect()}
    assert got == {key: [*values, shares[key[0], key[1][key[2] - 1]]] for key, values in expected.items()}


def test_audit_of_odd_tables(spark, monkeypatch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    odd = spark.createDataFrame([(None, "x", None), (1, "x", None), (1, "x", None), (2, "x", None)],
                                "doc_id long, text string, lang string")
    masks = filter_audit.mask_failures(odd).groupBy("mask").count().collect()
    assert {row["mask"]: row["count"] for row in masks} == {1: 2, 1 + 16: 2}
    monkeypatch.setattr(filter_audit, "BLOCK", 50)
    text = ("one two\tthree\x0bfour é中 " * 40 + "last").encode()
    assert filter_audit.count_words(text) == (201, 6)


def test_packed_fields_hold_very_large_counts():
    removed, redundant = filter_audit.step_outcomes(0b11111)
    many = 2**62
    assert (filter_audit.unpack(removed * many)[:, 0] == many).all()
    assert (filter_audit.unpack(redundant * many)[:, 1:] == many).all()


def test_products_by_residues_are_exact():
    rnd = np.random.default_rng(2)
    for width, size in [(1, 5), (64, 256), (700, 9000), (64, 2**24)]:
        a, b = rnd.integers(-size, size + 1, (7, width)), rnd.integers(-size, size + 1, (9, width))
        primes = hard_negatives.moduli(width, width * size * size)
        got = hard_negatives.exact_products(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
        assert got.tolist() == (a @ b.T).tolist()


@pytest.mark.parametrize("block", [300, 4_000_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(3, 8))
    rows = [(i, (centres[i % 3] + rnd.normal(size=8) * 0.8).round(1).tolist(), int(rnd.integers(0, 3))) for i in range(150)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(20)]
    odd = [(300, None, 1), (301, [None] + [1.0] * 7, 1), (302, [float("nan")] * 8, 1), (303, [1.0] * 8, None),
           (None, [1.0] * 8, 1), (304, [float("inf")] * 8, 1), (0, rows[0][1], rows[0][2]), (305, [2.0], 2), (306, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {}
    for row in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect():
        got[tuple(row[:3])] = tuple(row[3:])
    known = {i: ([int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)), label) for i, v, label in rows + odd[-2:]}
    expected = {}
    for anchor, (vector, label) in known.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in known.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            for rank, (score, i, _) in enumerate(near, 1):
                expected[anchor, positive_id, rank] = (i, -positive, -score)
    assert got == expected and got
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
