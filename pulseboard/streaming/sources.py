"""Streaming reads of the logs, with event time ready for watermarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_path(source_dir: str, name: str) -> str:
    """A one-name glob of ``<name>.parquet``.

    The glob lets a log stored as a single Parquet file stream the same way as
    a folder that keeps receiving files.
    """
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def read_log_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a log, all that have arrived in one micro-batch.

    Files are taken by modification time, which need not follow the times of
    their rows.  A limit on files per micro-batch lets the watermark pass rows
    that wait in the files left over, so set one only for logs whose files
    were written in order of time.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source_dir, name))


def event_time(col: str = "time") -> Column:
    """The wall-clock ``timestamp_ntz`` as an instant with the same UTC rendering.

    Watermarks need an instant; quarter-hour windows of this instant fall on
    the wall-clock quarter hours.  It is counted up from the date and the parts of
    the time, so no time zone, and no clock change in one, can shift it.
    """
    minutes = (F.unix_date(F.to_date(col)) * 24 + F.hour(col)) * 60 + F.minute(col)
    seconds = minutes.cast("long") * 60 + F.extract(F.lit("SECOND"), F.col(col))
    return F.timestamp_micros((seconds * 1_000_000).cast("long"))


def wall_clock(col: Column) -> Column:
    """Inverse of :func:`event_time`."""
    seconds = (F.unix_micros(col) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
