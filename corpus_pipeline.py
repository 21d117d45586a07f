"""Training corpus from raw documents, stage by stage.

Each stage is a function of ``(spark, docs, source_dir)`` whose result is
written and read again as the next one's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm import packing, quality_rules, similarity_join, source_mix, surrogates
from pulseboard.llm.queries import read_table, surrogate_key, tokenizer_file
from pulseboard.sources.storage import checkpoint_root


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.keep_one_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.replace_personal_data(docs, surrogate_key(spark), counted=False)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated so that their sources reach the target weights."""
    return source_mix.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents and the training sequences they go to."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents; stages are kept under the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
