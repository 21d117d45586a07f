"""All stages of the corpus pipeline on made-up rows with nulls, empty texts, copies and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_follow_each_other(spark, scratch_dir):
    rnd = random.Random(3)
    words = ["".join(rnd.choice(["ba", "de", "ku", "mi", "so"]) for _ in range(rnd.randint(1, 4))) for _ in range(400)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(60, 90))) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, "", "too short", f"Mrs. Jane Roe, j.roe@mail.example.com: {texts[2][::-1]}"]
    rows = [(i, text, "en", rnd.choice(["a", "b", None]), i, "own", "own", "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, "
                                       "_text string, _found string, n_replaced string")
    folder = scratch_dir + "/in"
    docs.write.parquet(f"{folder}/documents.parquet")
    stage_docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{scratch_dir}/{name.replace(' ', '-')}"
        stage(spark, stage_docs, folder).write.parquet(out)
        stage_docs = spark.read.parquet(out)
        assert stage_docs.columns == docs.columns, name
        assert {(r._text, r._found, r.n_replaced) for r in stage_docs.collect()} == {("own", "own", "own")}, name
        ids[name] = {r.doc_id for r in stage_docs.collect()}
    kept = {r.doc_id: r.text for r in stage_docs.collect()}
    good = ids["quality rules"]
    assert good and not {42, 43, 44} & good
    assert ids["near copies"] == good - {copy for first, copy in ((0, 40), (1, 41)) if first in good}
    assert ids["personal data"] == ids["near copies"] and set(kept) <= ids["near copies"]
    assert not any("Roe" in text or "j.roe" in text for text in kept.values())
    pieces = corpus_pipeline.STAGES[-1][1](spark, stage_docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(kept)
