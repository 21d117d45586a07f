"""Readers for the app's logs, always with a declared schema.

A log lives at ``<source_dir>/<name>.parquet`` (a file or a folder of files).
The declared schema means a column the job does not use is never read, and a
file whose footer drifts cannot change the types the operators see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseboard import schemas


def log_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, source_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(log_path(source_dir, name))


def read_feed_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, "feed_actions", schemas.FEED_ACTIONS)


def read_message_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, "message_actions", schemas.MESSAGE_ACTIONS)


def read_feed_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, "feed_dumps", schemas.FEED_DUMPS)


def read_experiments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, "experiments", schemas.EXPERIMENTS)
