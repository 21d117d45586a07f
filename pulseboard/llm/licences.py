"""Licence notices in texts, by rare words at matching positions.

Known notices are indexed by word and position.  For each notice whose
mandatory phrase a text has, those of its words are looked up that the fewest
texts of the corpus hold; it is found where enough of them stand at the same
distance from their places in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that by themselves name a licence, as words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Label: (mandatory phrase, opening words of the notice).
NOTICES = {
    "mit": ("permission is hereby granted free of charge",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    "apache-2": ("apache license version 2",
                 "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"),
    "bsd": ("redistribution and use in source and binary forms",
            "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    "gpl-3": ("gnu general public license version 3", "licensed under the gnu general public license version 3"),
    "gpl-2": ("gnu general public license version 2", "licensed under the gnu general public license version 2"),
    "mpl-2": ("mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    "cc-by-sa": ("attribution sharealike", "licensed under a creative commons attribution sharealike 4 0 "
                                           "international license"),
}
#: Usual headers of source files, with "or any later version" and without.
HEADERS = [(f"gpl-{version}", f"gnu general public license as published by the free software foundation {which}",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            f"general public license as published by the free software foundation {which}")
           for version in (2, 3) for which in (f"either version {version} of the license",
                                               f"version {version} of the license")]
TEMPLATES = [*[(label, *notice) for label, notice in NOTICES.items()], *HEADERS]
#: Words too common in any prose to find a notice by.
COMMON = set("a and any are as at be by for from in is it not of on or that the this to use with you may 0 2 3 4 v".split())
#: Rarest words of a notice that are looked up in a text, and those that must stand in place.
LOOKED_UP = 8
IN_PLACE = 3

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    # lower() also changes letters beyond A-Z; that neither joins nor parts words nor makes any of the phrases.
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS), "")


def index_words() -> list[str]:
    return sorted({word for *_, notice in TEMPLATES for word in notice.split()} - COMMON)


def by_rarity(docs: DataFrame) -> list[str]:
    """The index's words, those in the fewest texts first (a count for each word of the index)."""
    words = index_words()
    held = F.array_intersect(F.array(*map(F.lit, words)), _words(F.col("text")))
    counts = {row["word"]: row["count"] for row in
              docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def _starts(phrase: str) -> Column:
    """Places at which the phrase's words stand consecutively."""
    words = phrase.split()

    def stands(i: Column) -> Column:
        found = F.get("_words", i) == words[0]
        for k, word in enumerate(words[1:], 1):
            found = found & (F.get("_words", i + k) == word)
        return F.coalesce(found, F.lit(False))

    return F.when(F.col("_plain").contains(f" {phrase} "),
                  F.filter(F.sequence(F.lit(0), F.size("_words") - 1), stands)).otherwise(F.array().cast("array<int>"))


def _in_place(notice: str, looked_up: Column) -> Column:
    """The most looked-up words that agree on where the notice begins."""
    postings = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(i).alias("at"))
                         for i, word in enumerate(notice.split()) if word not in COMMON])
    places = F.filter(F.transform("_words", lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
                      lambda place: F.array_contains(looked_up, place["word"]))
    votes = F.sort_array(F.flatten(F.transform(places, lambda place: F.transform(
        F.filter(postings, lambda posting: posting["word"] == place["word"]),
        lambda posting: place["at"] - posting["at"]))))
    return F.aggregate(votes, F.struct(F.lit(-2**30).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best")),
                       lambda seen, vote: F.struct(
                           vote.alias("last"),
                           F.when(vote == seen["last"], seen["run"] + 1).otherwise(1).alias("run"),
                           F.greatest(seen["best"], F.when(vote == seen["last"], seen["run"] + 1).otherwise(1))
                           .alias("best")), lambda seen: seen["best"])


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences of every row of ``docs (doc_id, text)``.

    Returns ``doc_id, n_words, n_base`` (places of the phrases), ``first_word``
    and ``last_word`` (their smallest and largest word position, else null),
    ``base_labels``, ``labels`` (those and the notices') and ``score``: 1 for a
    phrase, else the share of looked-up words in place in the best notice.  A
    null text counts as empty; each row is judged on its own.
    """
    rarest = by_rarity(docs)
    out = docs.select("doc_id", _words(F.col("text")).alias("_words"))
    out = out.withColumn("_plain", F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" ")))

    def rare(notice: str) -> Column:
        own = [F.lit(word) for word in rarest if word in notice.split()]
        return F.slice(F.array_intersect(F.array(*own), F.col("_words")), 1, LOOKED_UP)

    out = out.withColumns({f"_{label}": _starts(phrase) for phrase, label in PHRASES.items()} | {
        f"_rare_{i}": F.when(F.col("_plain").contains(f" {phrase} "), rare(notice))
        for i, (_, phrase, notice) in enumerate(TEMPLATES)})
    out = out.withColumns({f"_notice_{i}": F.when(F.size(f"_rare_{i}") >= IN_PLACE, _in_place(
        notice, F.col(f"_rare_{i}"))).otherwise(0) for i, (*_, notice) in enumerate(TEMPLATES)})
    places = F.concat(*[F.col(f"_{label}") for label in PHRASES.values()])
    base = [F.when(F.size(f"_{label}") > 0, label) for label in PHRASES.values()]
    more = [F.when(F.col(f"_notice_{i}") >= IN_PLACE, label) for i, (label, *_) in enumerate(TEMPLATES)]

    def joined(labels: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")

    best = F.greatest(*[F.when(F.col(f"_notice_{i}") >= IN_PLACE, F.col(f"_notice_{i}")).otherwise(0)
                        for i in range(len(TEMPLATES))])
    return out.withColumn("_all", places).select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), F.size("_all").cast("long").alias("n_base"),
        F.array_min("_all").cast("long").alias("first_word"), F.array_max("_all").cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(base + more).alias("labels"),
        F.when(F.size("_all") > 0, 1.0).otherwise(F.least(F.lit(1.0), best / LOOKED_UP)).alias("score"))
