"""Toxicity of texts: boosted trees over a few dense rates, with calibrated scores."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.storage import ensure_lineage_checkpoints

#: Insults of the languages covered, as they are written in lower case.
INSULTS = ("trash pathetic idiot worthless disgusting stupid clown scum loser moron dumb imbecile garbage filth vermin "
           "pig jerk bastard dummkopf trottel abschaum widerlich arschloch idiota imbécil estúpido basura asqueroso "
           "connard imbécile crétin ordure abruti").split()
#: Digits and signs that stand for letters in disguised words.
DISGUISE = {"i": "i1!|", "o": "o0", "e": "e3", "a": "a4@", "s": "s5$", "t": "t7"}
SECOND_PERSON = "you|your|youre|yourself|u|ur|du|dich|dein|tu|te|toi|vous|usted|eres"
FLAGGED = 0.3
#: Rows of these remainders of crc32(doc_id) modulo 4 fit the trees, the calibration, and are held out.
FIT, CALIBRATE, HELD_OUT = (0, 1), 3, 2

#: Labelled texts that word beginnings are learned from, and the share of toxic ones that marks a beginning.
LEXICON_ROWS = 20_000
BEGINNING = 5
MARKS = 0.8

_ANY = "|".join(INSULTS)
_DISGUISED = "|".join("".join(f"[{DISGUISE[c]}]" if c in DISGUISE else c for c in word) for word in INSULTS)
RATES = ["learned", "insults", "insult_density", "disguised", "aimed", "capitals", "punctuation", "exclamations", "length"]


def learned_beginnings(docs: DataFrame, truth: DataFrame) -> list[str]:
    """Beginnings of words that mostly toxic texts hold, from up to ``LEXICON_ROWS`` labelled ones; 200 at most."""
    chosen = F.broadcast(truth.orderBy(F.xxhash64("doc_id")).limit(LEXICON_ROWS))
    words = F.filter(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+"), lambda word: F.length(word) >= BEGINNING)
    held = (docs.join(chosen, "doc_id").select("label", F.explode(F.array_distinct(
        F.transform(words, lambda word: F.substring(word, 1, BEGINNING)))).alias("beginning"))
        .groupBy("beginning").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    found = held.where((F.col("toxic") >= 5) & (F.col("toxic") >= MARKS * F.col("all")))
    return [row["beginning"] for row in found.orderBy(F.col("toxic").desc(), "beginning").limit(200).collect()]


def rates(docs: DataFrame, beginnings: list[str]) -> DataFrame:
    """``docs`` with the rates that scores rest on; a null or empty text has zeros."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count(pattern: str) -> F.Column:
        return F.regexp_count(text, F.lit(pattern))

    size = F.length(text) + 1
    learned = count(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(beginnings)})") if beginnings else F.lit(0)
    out = docs.withColumn("learned", learned * 1000.0 / (size + 200)).withColumn("insults", count(rf"(?i)\b(?:{_ANY})\b").cast("double"))
    return out.withColumns({
        "insult_density": F.col("insults") * 1000 / (size + 200),
        "disguised": (count(rf"(?i)(?<![\w@$!|])(?:{_DISGUISED})(?![\w@$|])") - F.col("insults")).cast("double"),
        "aimed": F.when(F.col("insults") > 0, count(
            rf"(?i)\b(?:{SECOND_PERSON})\b(?:\W+\w+){{0,5}}?\W+(?:{_ANY})\b")).otherwise(0).cast("double"),
        "capitals": count("[A-Z]{2,}") * 100 / size,
        "punctuation": count(r"[^\w\s]+") * 100 / size,
        "exclamations": count("[!?]{2,}") * 100 / size,
        "length": F.log(size.cast("double")),
    })


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs (doc_id, text)``.

    ``labels (doc_id, toxic)`` teach from rows that are not held out; rows with
    a null label or id teach nothing, and an id labelled twice counts as toxic
    if either label says so.  With one class only, every score is that class's
    share; without labels it is 0.
    """
    ensure_lineage_checkpoints(docs.sparkSession)
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    truth = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label"))
    beginnings = learned_beginnings(docs.select("doc_id", "text"), truth.where(part.isin(*FIT)))
    rows = (rates(docs.select("doc_id", "text"), beginnings).drop("text").withColumn("_part", part).checkpoint())
    rows = VectorAssembler(inputCols=RATES, outputCol="features").transform(rows)
    taught = rows.where(F.col("_part") != HELD_OUT).join(truth, "doc_id").select("_part", "features", "label")
    shares = taught.agg(F.avg("label").alias("all"), F.avg(F.when(F.col("_part").isin(*FIT), F.col("label"))).alias("fit"),
                        F.count(F.when(F.col("_part") == CALIBRATE, 1)).alias("calibrated")).first()
    if shares["fit"] is None or shares["fit"] in (0.0, 1.0) or not shares["calibrated"]:
        scored = rows.withColumn("score", F.lit(shares["all"] or 0.0))
    else:
        trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(taught.where(F.col("_part").isin(*FIT)))
        raw = vector_to_array("probability")[1]
        # Very many texts share a score, so each score is one weighted row.
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="score", weightCol="weight").fit(
            trees.transform(taught.where(F.col("_part") == CALIBRATE)).groupBy(raw.alias("raw"))
            .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")))
        scored = calibration.transform(trees.transform(rows).withColumn("raw", raw))
    return scored.select("doc_id", F.coalesce(F.col("_part") == HELD_OUT, F.lit(False)).alias("held_out"),
                         F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score")).alias("score")).withColumn(
        "predicted", (F.col("score") >= FLAGGED).cast("int"))
