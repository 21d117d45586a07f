"""The operations of this package over the whole tables of a folder.

Every function takes ``(spark, source_dir)`` and reads
``<source_dir>/<table>.parquet``.  Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import (filter_audit, hard_negatives, licences, packing, quality_rules, repeated_text,
                            similarity_join, source_mix, surrogates, text_tree, token_counts, toxicity, vector_search)
from pulseboard.sources.storage import ensure_lineage_checkpoints

#: Key of the surrogates; set the configuration value ``pulseboard.surrogate.key`` to a secret of your own.
KEY_CONF = "pulseboard.surrogate.key"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_CONF, "not a secret")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similarity_join.link_similar(read_table(spark, source_dir, "documents"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is taken so that sources reach weights 1, 2, 3, 1, ..."""
    mixed = source_mix.mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024, with a checksum for the ids of each piece."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            tokens, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
            sums = pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "ids_crc32", sums)

    packed = packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.mapInArrow(summed, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                     "sequence_id long, offset long")


def surrogate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    return surrogates.replace_personal_data(read_table(spark, source_dir, "documents"), surrogate_key(spark))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without repeated passages."""
    return repeated_text.remove_repeats(read_table(spark, source_dir, "documents")).drop("kept")


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.find_licences(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector, among all."""
    return vector_search.nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def counted_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    ensure_lineage_checkpoints(spark)
    measured = quality_rules.measure(read_table(spark, source_dir, "documents")).drop("text").checkpoint()
    return quality_rules.judge(measured, quality_rules.robust_estimates(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited version and with the next document."""
    return text_tree.compare_with_edits(read_table(spark, source_dir, "documents"))


def audited_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each language in every order."""
    return filter_audit.audit_filters(read_table(spark, source_dir, "documents"),
                                      read_table(spark, source_dir, "labels"))


def hard_negatives_of_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh has a shifted label, as noisy labels do."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0,
                                              label)
