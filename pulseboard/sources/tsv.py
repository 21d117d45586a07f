"""Tab-separated text that keeps every value.

Files begin with a line of column names.  In a field, ``\\t``, ``\\n``, ``\\r``,
``\\b``, ``\\f`` and ``\\0`` stand for the control characters and ``\\\\`` for a
backslash; a null is ``\\N``.  So a null, an empty text and the text ``\\N`` stay
apart, and a line break always ends a row.  Quotes have no meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.sources.storage import ensure_lineage_checkpoints

NULL = "\\N"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\b": "\\b", "\f": "\\f", "\0": "\\0"}
#: Most files whose headers are shipped to every task; past this they are joined by shuffle.
HEADERS_BROADCAST_ROWS = 1_000_000


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, escaped in ESCAPES.items():
        out = F.replace(out, F.lit(character), F.lit(escaped))
    return out


def unescape(text: Column) -> Column:
    def without_backslashes(part: Column) -> Column:
        for character, escaped in ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(character))
        return part

    # Pairs of backslashes are set aside first, so '\\\\n' is a backslash and an n.
    parts = F.transform(F.split(text, r"\\\\", -1), without_backslashes)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated files, each under a header line, replacing what is at ``path``."""
    cells = [F.coalesce(escape(F.col(f"`{name}`").cast("string")), F.lit(NULL)).alias(name) for name in df.columns]
    # Quotes and comments begin with characters that no escaped text has, so there are none.
    (df.select(*cells).write.mode("overwrite").option("header", True).option("sep", "\t").option("quote", "\0")
     .option("comment", "\b").option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _inferred_schema(spark: SparkSession, path: str) -> StructType:
    return (spark.read.option("sep", "\t").option("header", True).option("nullValue", NULL).option("quote", "")
            .option("inferSchema", True).csv(path)).schema


def read_tsv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The columns of ``schema`` from tab-separated files with a header line.

    Columns are found by their names in each file's own header, so their order
    may differ from file to file, and others may stand between them.  A line that
    holds all the names is a header wherever it stands.  Reading fails on a
    line that has not as many fields as its header, on a file without one
    header, and on a value that is not of its column's type.  Give ``schema`` in
    production; without it the types are inferred, which costs an extra pass.
    """
    ensure_lineage_checkpoints(spark)
    schema = _inferred_schema(spark, path) if schema is None else schema
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.split(F.rtrim("value", F.lit("\r")), "\t", -1).alias("fields"))
    is_header = F.forall(F.array(*map(F.lit, schema.fieldNames())), lambda name: F.array_contains(F.col("fields"), name))
    headers = (lines.where(is_header).groupBy("file").agg(F.min("fields").alias("header"), F.max("fields").alias("_last"))
               .where(F.col("header") == F.col("_last")).select("file", "header").checkpoint())
    rows = lines.where(~is_header).join(broadcast_if_small(headers, HEADERS_BROADCAST_ROWS), "file", "left")
    whole = F.when(F.size("fields") == F.size("header"), F.col("fields")).otherwise(F.raise_error(
        F.concat(F.lit("not as many fields as in the header of "), "file", F.lit(": "), F.array_join("fields", "\t"))))

    def value(name: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.when(field != NULL, unescape(field))

    return rows.withColumn("fields", whole).select(
        *(value(field.name).cast(field.dataType).alias(field.name) for field in schema))
