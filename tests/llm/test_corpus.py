"""The corpus operations against brute-force versions on small, made-up rows.

The rows hold null, empty and repeated texts, near copies and odd characters;
names, addresses and numbers in them are invented.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm.byte_tokens import byte_tokenizer
from pulseboard.llm import (licences, packing, quality_rules, repeated_text, similarity_join, source_mix, surrogates,
                            token_counts, toxicity, vector_search)
from pulseboard.llm.queries import packed_documents, tokenizer_file
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, copies string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_rows() -> list[tuple]:
    rnd = random.Random(5)
    words = ["".join(rnd.choice(["ba", "de", "É", "ku", "X", "中", "1"]) for _ in range(rnd.randint(1, 4))) for _ in range(300)]
    long = [rnd.choice(words) for _ in range(300)]
    near = [*long[:150], "changed", *long[151:]]
    far = [*long[:100], *[rnd.choice(words) for _ in range(200)]]
    texts = [None, "", " \n\t", "one", "One", "a b c d e f g h i", "a b c d e f g h i j", "x y z " * 20,
             " ".join(long), " ".join(near), " ".join(far), " ".join(long), "line one\nline one\n\nother  | # line",
             *[" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 60))) for _ in range(12)]]
    rows = [(i, text, "en", rnd.choice(["s1", "s2", None]), "own column") for i, text in enumerate(texts)]
    return [*rows, rows[8], (None, "without id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(docs, empty):
    sets = {row[0]: shingles(row[1]) for row in made_up_rows() if row[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = similarity_join.link_similar(docs).collect()
    assert len(got) == len(made_up_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert similarity_join.link_similar(empty).count() == 0
    kept = similarity_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_groups_with_strays_keep_every_link_and_leave_no_shuffle_files(spark, monkeypatch):
    # Made-up texts: one large group of near copies, and chains that leave it word by word.
    monkeypatch.setattr(similarity_join, "PIVOT_ROUNDS", ((0, 1), (1, 2), (2, similarity_join.LAST)))
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 120, 4)]
    texts += [" ".join([*(f"{chain}{i}" for i in range(n)), *base[n:]]) for chain in "xyz" for n in range(20, 100, 6)]
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    assert 1 < len(set(group)) < len(texts)
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = files.getAllFiles().size()
    linked = similarity_join.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert files.getAllFiles().size() <= before
    assert {r.doc_id: r.component_id for r in linked.collect()} == dict(enumerate(group))


def test_rows_that_share_an_id_are_linked_by_their_own_texts(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [(1, one), (1, two), (2, one + " more"), (3, two + " more")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in similarity_join.link_similar(table).collect()} == {1}
    assert sorted(tuple(r) for r in similarity_join.keep_one_of_each_group(table).collect()) == sorted(rows[:2])


def test_signatures_meet_for_every_similar_pair():
    rnd = np.random.default_rng(1)
    for size in [*range(4, 40), 100, 333]:
        for _ in range(20):
            pool = rnd.integers(0, 2**63, size=3 * size).astype(np.uint64)
            a = np.unique(pool[:size])
            drop = rnd.integers(0, size // 5 + 1)
            b = np.unique(np.concatenate([a[drop:], pool[size:size + rnd.integers(0, size // 4 + 1)]]))
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                assert set(similarity_join.signatures(a)) & set(similarity_join.signatures(b)), (len(a), len(b))
            bits = [x ^ y for x, y in zip(similarity_join.sketch(a), similarity_join.sketch(b))]
            assert sum((x & (2**64 - 1)).bit_count() for x in bits) <= len(a) + len(b) - 2 * common


def test_source_mix_shares_by_weight_up_to_the_limit(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), ("c", 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.target_sizes(source_mix.cycling_weights(sizes)).collect()}
    assert got == pytest.approx({"a": 700.0, "b": 30.0, "c": 270.0})
    mixed = source_mix.mix_sources(docs).collect()
    assert len(mixed) == len(made_up_rows()) and all(0 <= r.copies <= 3 for r in mixed)
    repeated = source_mix.repeat_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in mixed)
    assert source_mix.mix_sources(empty).count() == 0


def test_every_source_comes_near_its_target(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    mixed = source_mix.mix_sources(documents).groupBy("_row.source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(mixed) > 10
    for row in mixed:
        assert abs(row.taken - row.target) < 0.05 * row.target


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack_documents(docs, path, 128).collect()
    for doc_id, text, *_ in made_up_rows()[:25]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for row in (r for r in rows if r.doc_id == doc_id):
            assert row.doc_tokens == len(ids)
            assert row.ids == ids[row.start:row.start + row.length].tolist()
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 128
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_documents_have_checksums_of_their_ids(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    sums = Counter(zlib.crc32(np.array(row.ids, dtype="<u4").tobytes())
                   for row in packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect())
    assert Counter(row.ids_crc32 for row in packed_documents(spark, scratch_dir).collect()) == sums


def test_byte_tokens_equal_the_library():
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_tokenizer(path)
    letters = "abehinorst'ABC 12.,!?\n\t éßж漢\u0301\U0001f600\x85\u200b"
    drawn = np.random.default_rng(3).integers(0, len(letters), size=(500, 40))
    texts = ["", " ", "a <|endoftext|> b", "\n" * 1_500_000, "ab" * 50_000, *["".join(letters[i] for i in row) for row in drawn]]
    texts += ["a b", "b a\n", "a\tb c d\n", " a b", "a b ", "a \tb", "one  two", "a\n b", "x", *[text.replace(" ", "a ") for text in texts[9:]]]
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [own.encode(text).tolist() for text in texts] == expected
    assert [ids.tolist() for ids in own.encode_all(texts)] == expected


def test_surrogates_keep_kind_identity_and_the_rest(spark, empty):
    rows = [("Mrs. Jane Roe, +1 (017) 555-7713, j.roe@mail.example.com", "x"), ("or +1 017 555 7713 and Ms Roe.", "x"),
            ("nothing here", None), ("", "x"), (None, "x")]
    got = surrogates.replace_personal_data(spark.createDataFrame(rows, "text string, n_replaced string"), "key").collect()
    first, second = got[0].text, got[1].text
    assert [r.n_replaced for r in got] == [3, 2, 0, 0, 0] and [r.text for r in got[2:]] == ["nothing here", "", None]
    assert "Roe" not in first + second and "7713" not in first + second and "j.roe" not in first
    assert re.sub(r"\D", "", second) == re.sub(r"\D", "", first.split("@")[0])[:11]
    assert re.search(r"Ms (\w+)\.", second)[1] in first
    assert surrogates.replace_personal_data(empty, "key").count() == 0


def test_later_mentions_of_a_person_get_the_same_surrogates(spark):
    rows = [("Mrs. Jane Roe came. Jane Roe spoke; Roe's talk, said Jane, was Good.",), ("Prof. Dr. Max Doe and Dr Poe. Doe left.",),
            ("Roe is a place here.",)]  # made up
    got = surrogates.replace_personal_data(spark.createDataFrame(rows, "text string"), "key").collect()
    given, name = re.match(r"Mrs\. (\w+) (\w+) came", got[0].text).groups()
    assert got[0].text == f"Mrs. {given} {name} came. {given} {name} spoke; {name}'s talk, said {given}, was Good."
    doe = re.fullmatch(r"Prof\. Dr\. (\w+) (\w+) and Dr (\w+)\. (\w+) left\.", got[1].text)
    assert doe[2] == doe[4] and not {"Max", "Doe", "Poe"} & set(doe.groups())
    assert got[2].text == rows[2][0] and [r.n_replaced for r in got] == [4, 3, 0]


def test_surrogates_never_meet(spark):
    values = spark.range(12000).select(F.concat_ws(".", F.lit("93"), F.lit("7"), (F.col("id") / 256).cast("int"),
                                                   F.col("id") % 256).alias("text"))
    assert surrogates.replace_personal_data(values, "key").select("text").distinct().count() == 12000


def test_names_of_every_form_are_replaced(spark):
    texts = ["Dr. O'Brien met Ms Smith-Jones and Mr. McDonald.", "Jane Roe lives in Paris.", "Mr. J. SMITH wrote; Smith read.",
             "госпожа Ольга Иванова и господин Петров", "The GNU General Public License, Of Of"]  # made up
    got = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"),
                                                            "key").collect()]
    assert re.fullmatch(r"Dr\. [A-Z][a-z]+n met Ms [A-Z][a-z]+n and Mr\. [A-Z][a-z]+n\.", got[0])
    assert re.fullmatch(r"(?!Jane)[A-Z][a-z]+na (?!Roe)[A-Z][a-z]+n lives in Paris\.", got[1])
    assert re.fullmatch(r"Mr\. [A-Z]\. (?!SMITH)([A-Z]+N) wrote; (?!Smith)([A-Z][a-z]+n) read\.", got[2])
    assert len(set(re.findall(r"\w+n\b", got[2].lower()))) == 1
    assert re.fullmatch(r"госпожа (?!Ольга)[А-Я][а-я]+на (?!Иванова)[А-Я][а-я]+нова и господин (?!Петров)[А-Я][а-я]+нов", got[3])
    assert got[4] == texts[4]


def test_given_names_stay_distinct_and_other_columns_whole(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", 2)  # so that most first attempts collide
    letters = "abcdefghijklmno"
    names = [f"Mr K{a}{b}{c} Roe" for a in letters for b in letters for c in letters[:8]]  # made up
    rows = spark.createDataFrame([(name, i, "x") for i, name in enumerate(names)], "text string, _found int, n_replaced string")
    got = surrogates.replace_personal_data(rows, "key", counted=False).collect()
    assert len({r.text for r in got}) == len(names) and len({r.text.split()[2] for r in got}) == 1
    assert sorted(r._found for r in got) == list(range(len(names))) and {r.n_replaced for r in got} == {"x"}


def test_surrogates_cannot_run_out(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SAME_FORMAT", 1)
    monkeypatch.setattr(surrogates, "_digits", lambda value, stream: F.lit("1000 0000 0000 0"))  # a single surrogate
    rows = spark.range(300).select(F.format_string("4%015d", "id").alias("text"))
    assert surrogates.replace_personal_data(rows, "key").select("text").distinct().count() == 300


def test_toxicity_learns_from_labels(spark, empty):
    rows = [(i, f"word{i % 7} and more " + ("you idiot" if i % 3 == 0 else "fine") + " text", int(i % 3 == 0)) for i in range(240)]
    table = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    assert len(got) == 241 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in got if r.held_out)
    assert toxicity.score_toxicity(empty, table.limit(0)).count() == 0


def without_repeats(rows: list[tuple]) -> set[tuple]:
    """Brute force: id, sizes, spans and checksum of what is left of each text."""
    count = Counter()
    for _, text, *_ in rows:
        data = (text or "").encode()
        count.update(data[i:i + 200] for i in range(len(data) - 199))
    expected = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 199):
            if count[data[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        expected.append((str(doc_id), len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return set(expected)


def test_repeated_passages(docs, empty):
    expected = without_repeats(made_up_rows())
    got = repeated_text.remove_repeats(docs).drop("kept").collect()
    assert {(str(r.doc_id), *r[1:]) for r in got} == expected
    assert any(row[2] for row in expected)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_a_passage_in_very_many_texts_is_shared_out(spark, monkeypatch):
    rnd = random.Random(6)  # the texts are made up
    passage, other = ("".join(rnd.choice("abcdefgh ") for _ in range(size)) for size in (330, 260))
    rows = [(i, "".join(rnd.choice("klmnop ") for _ in range(rnd.randint(0, 150))) + (passage if i % 9 else other)
             + "".join(rnd.choice("klmnop ") for _ in range(rnd.randint(0, 150)))) for i in range(1300)]
    compare = repeated_text._compare

    def watched(batches):
        groups = Counter()

        def seen():
            for batch in batches:
                groups.update(batch.column("anchor").to_pylist())
                yield batch
        yield from compare(seen())
        assert max(groups.values(), default=0) <= 1000, "one task compares all surroundings of an anchor"

    monkeypatch.setattr(repeated_text, "_compare", watched)
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).drop("kept").collect()
    assert {(str(r.doc_id), *r[1:]) for r in got} == without_repeats(rows)


def test_licences(spark, empty):
    notice = licences.NOTICES["bsd"][1]
    rows = [(1, "Released under the MIT License, CC-BY/NC."), (2, notice.upper()), (3, None), (4, "the mit"), (None, "")]
    got = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 5, "cc-by-nc,mit")
    assert (got[2].base_labels, got[2].labels, got[2].n_base) == ("", "bsd", 0) and 0 < got[2].score <= 1
    assert got[3].n_words == 0 and got[3].first_word is None and got[4].labels == ""
    assert licences.find_licences(empty).count() == 0


def test_notices_are_found_beside_others(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
              "General Public License as published by\n# the Free Software Foundation, either version {} of the License, "
              "or\n# (at your option) any later version.")
    three = "\n\n".join(licences.NOTICES[label][1] for label in ("mit", "bsd", "apache-2"))
    rows = [(1, three), (2, header.format(3)), (3, header.format(2)), (4, header.format(3).replace("GNU", "GNU Lesser"))]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {1: "apache-2,bsd,mit", 2: "gpl-3", 3: "gpl-2", 4: ""}


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rnd.normal(size=6)]) for i in range(600)]
    vectors += [(600 + i, vectors[0][1]) for i in range(9)] + [(700, None), (701, [0.0] * 6), (702, [float("nan")] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    sound = [(i, np.array(x) / np.linalg.norm(x)) for i, x in vectors[:609]]
    hits = 0
    for query, vector in (x for x in sound if x[0] % 50 == 0):
        best = sorted((-round(float(vector @ x), 12), i) for i, x in sound if i != query)[:5]
        hits += len({i for _, i in best} & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.9 * 5 * 13
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [600, 601, 602, 603, 604]
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_leaves_are_visited_until_they_hold_enough():
    points = np.random.default_rng(5).normal(size=(1500, 3))
    tree = vector_search.ClusterTree(points / np.linalg.norm(points, axis=1, keepdims=True))
    held = dict.fromkeys(range(tree.leaves), 2)
    assert [len(tree.visit(points[0], count, held, 6)) for count in (1, 3, 4)] == [3, 3, 4]


def test_token_counts_equal_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer_file("piece_bpe_32k.model")
    model, counter = SentencePieceProcessor(model_file=path), token_counts.PrefixCounter(path)
    rnd = random.Random(2)
    texts = ["".join(rnd.choice([" ", "  ", "\n", "the", "ing", "中", "▁", "\0", "<s>", "😀"]) for _ in range(20)) for _ in range(200)]
    assert [counter.count(x) for x in texts] == [len(model.encode(x)) for x in texts]
    for text in texts[:20]:
        assert counter.prefix_counts(text) == [len(model.encode(text[:i])) for i in range(len(text) + 1)]
    assert [r.n_tokens for r in token_counts.count_tokens(docs, path).collect()] == [
        len(model.encode(row[1] or "")) for row in made_up_rows()]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_long_words_are_counted_in_one_pass(spark):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer_file("piece_bpe_32k.model")
    model, rnd = SentencePieceProcessor(model_file=path), random.Random(4)
    text = "a word " + "".join(rnd.choice("中国人民是的在不了有abth") for _ in range(8000))
    tracemalloc.start()
    counts = token_counts.PrefixCounter(path).prefix_counts(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
    assert all(counts[i] == len(model.encode(text[:i])) for i in [*range(0, len(text), 501), len(text)])
    row = token_counts.count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).first()
    assert row.n_tokens == counts[-1] and row.over_limit
    assert row.fitting_chars == max(i for i, count in enumerate(counts) if count <= 4096)


def test_quality_counts_and_outliers(spark, docs, empty):
    for row in quality_rules.measure(docs).collect():
        words = WORD.findall(row.text or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    rnd = random.Random(4)
    usual = [(" ".join(rnd.choice("abcdefgh") * rnd.randint(2, 7) for _ in range(150)), "en", "s") for _ in range(200)]
    odd = [(" ".join("#%" + rnd.choice("abcdefgh") * 4 for _ in range(150)), "en", "s") for _ in range(20)]
    kept = quality_rules.keep_good_texts(spark.createDataFrame(usual + odd, "text string, lang string, source string"))
    assert sorted(r.text for r in kept.collect()) == sorted(x[0] for x in usual)
    assert quality_rules.keep_good_texts(empty).count() == 0
