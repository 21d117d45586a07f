"""Where jobs keep their tables and checkpoints.

Tables go under ``pulseboard.output.dir`` when the session sets it, else under
the session's warehouse folder.  Streaming state and lineage cuts go under the
cluster's ``spark.checkpoint.dir``; only when that is unset does the library
choose a folder beside its tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "pulseboard.output.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_tag(source_dir: str) -> str:
    """A short, stable folder name for the tables derived from one set of logs."""
    name = source_dir.rstrip("/").rsplit("/", 1)[-1] or "logs"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{safe}-{digest}"


def table_location(spark: SparkSession, source_dir: str, table: str) -> str:
    """Folder of ``table`` derived from the logs in ``source_dir``."""
    return f"{output_root(spark)}/{dataset_tag(source_dir)}/{table}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else one beside the tables.

    Stable across sessions, so a restarted stream finds its progress.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{output_root(spark)}/_checkpoints"
    return current.rstrip("/")


def ensure_lineage_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root` if the
    context has no checkpoint folder yet."""
    try:
        context = spark.sparkContext
    except Exception:
        return
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))


def store(df: DataFrame) -> DataFrame:
    """``df`` cut from its lineage by a checkpoint, with the shuffle files behind it deleted.

    A plain checkpoint leaves them on the executors' disks for as long as the
    session lives.  They are of no use once the rows are in the shared folder.
    """
    spark = df.sparkSession
    ensure_lineage_checkpoints(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for plans made under it
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def checkpoint_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """Checkpoint folder of one streaming query over the logs in ``source_dir``.

    The path also names the table folder the query writes to, so a stream
    pointed at a new output location starts fresh instead of resuming
    progress that belongs to other tables.
    """
    sink = hashlib.sha1(output_root(spark).encode()).hexdigest()[:8]
    return f"{checkpoint_root(spark)}/pulseboard/{dataset_tag(source_dir)}/{sink}/{name}"
