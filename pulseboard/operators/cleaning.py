"""Validation of the raw logs: de-duplication, action normalisation, export parsing.

Clients deliver some rows twice, spell actions loosely and exports carry
broken lines.  These operators split input into clean rows and rejected rows
with a reason, so nothing is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard import schemas
from pulseboard.functions.columns import action_of, event_date

VALID_ACTIONS = ("view", "like")
NULL_TOKEN = "\\N"
# Java regular expressions; \z is the very end of the text (a "$" would also
# match before a trailing carriage return).
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INT_PATTERN = r"^-?[0-9]+\z"


def has_valid_action() -> Column:
    """Whether a feed row's action, trimmed and lower-cased, is 'view' or 'like'."""
    return F.coalesce(action_of("action").isin(*VALID_ACTIONS), F.lit(False))


def has_receiver() -> Column:
    return F.col("receiver_id").isNotNull()


def _distinct(rows: DataFrame) -> DataFrame:
    """``rows`` without copies, combined in tasks of an even size.

    A task that combines copies holds all its different rows in memory, and one
    split of a well compressed file has many millions.  So the rows are dealt
    out by size first; equal rows mostly meet there, and very many copies of
    one row are spread over several tasks.
    """
    dealt = rows.withColumn("_row", F.xxhash64(*rows.columns)).hint("rebalance", "_row").drop("_row")
    return dealt.dropDuplicates()


def split_feed_actions(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) feed rows.

    A row is clean when its action is valid; the action is then written in its
    plain form, and rows that are identical in all eleven columns after that
    (NULLs equal) are kept once.  Other columns are copied unchanged and
    ``event_date`` is added.  Rejected rows keep their raw columns and a ``reason``.
    """
    rows, valid = feed.select(*schemas.FEED_ACTIONS.fieldNames()), has_valid_action()
    # Validity depends on the row alone, so the large shuffle carries valid rows only.
    clean = (_distinct(rows.where(valid).withColumn("action", action_of("action")))
             .withColumn("event_date", event_date("time")))
    rejected = (_distinct(rows.where(~valid))
                .withColumn("reason", F.when(F.col("action").isNull(), "null_action").otherwise("unknown_action"))
                .withColumn("event_date", event_date("time")))
    return clean, rejected


def split_message_actions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) message rows: distinct rows, rejected when no recipient is named."""
    rows = messages.select(*schemas.MESSAGE_ACTIONS.fieldNames())
    clean = _distinct(rows.where(has_receiver())).withColumn("event_date", event_date("time"))
    rejected = (_distinct(rows.where(~has_receiver())).withColumn("reason", F.lit("null_receiver"))
                .withColumn("event_date", event_date("time")))
    return clean, rejected


def _strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _int_field(field: Column, type_name: str, nullable: bool) -> tuple[Column, Column]:
    """(parsed value, is_ok) of an integer field; '\\N' is NULL when ``nullable``."""
    is_null = field == F.lit(NULL_TOKEN)
    parsed = F.when(field.rlike(INT_PATTERN), field.try_cast(type_name))
    ok = parsed.isNotNull() | (is_null if nullable else F.lit(False))
    return F.when(is_null, F.lit(None).cast(type_name)).otherwise(parsed), ok


def parse_feed_dumps(dumps: DataFrame) -> DataFrame:
    """Classify every export line as 'parsed', 'skipped' or 'bad' and parse the good ones.

    A line (after one trailing carriage return is removed) is skipped when
    empty or equal to the header.  It parses when it has exactly 11
    tab-separated fields in feed column order: user_id a decimal 64-bit
    integer, time 'yyyy-MM-dd HH:mm:ss' naming a real calendar time, the
    other integers of their column types or '\\N', text fields kept as
    written with '\\N' as NULL.  Everything else is bad, with a reason.

    Output: dump_id, line_no, line, status, reason and the feed columns.
    """
    header = "\t".join(schemas.FEED_DUMP_COLUMNS)
    line = _strip_cr(F.col("line"))
    df = dumps.select("dump_id", "line_no", "line", line.alias("_l"))
    df = df.withColumn("_f", F.split(F.col("_l"), "\t", -1))
    f = [F.get(F.col("_f"), i) for i in range(len(schemas.FEED_DUMP_COLUMNS))]
    user_id = F.when(f[0].rlike(INT_PATTERN), f[0].try_cast("long"))
    time_ok = f[3].rlike(TIME_PATTERN)
    parts = [F.substring(f[3], start, length).cast("int") for start, length in
             ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(f[3], 18, 2).cast("decimal(8,6)")
    time_ntz = F.when(time_ok, F.call_function("try_make_timestamp_ntz", *parts, seconds))
    # A real calendar time formats back to the text it was parsed from.
    time_real = time_ntz.isNotNull() & (F.date_format(time_ntz, "yyyy-MM-dd HH:mm:ss") == f[3])
    post_id, post_ok = _int_field(f[1], "long", True)
    gender, gender_ok = _int_field(f[4], "int", True)
    age, age_ok = _int_field(f[5], "int", True)
    exp_group, group_ok = _int_field(f[10], "int", True)

    def text(c: Column) -> Column:
        return F.when(c == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(c)

    n_fields = F.size("_f")
    reason = (F.when(n_fields != 11, F.lit("field_count"))
              .when(user_id.isNull(), F.lit("bad_user_id"))
              .when(~time_real, F.lit("bad_time"))
              .when(~post_ok, F.lit("bad_post_id"))
              .when(~gender_ok, F.lit("bad_gender"))
              .when(~age_ok, F.lit("bad_age"))
              .when(~group_ok, F.lit("bad_exp_group")))
    skipped = (F.col("_l") == F.lit("")) | (F.col("_l") == F.lit(header))
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("parsed")).otherwise(F.lit("bad"))
    return df.select(
        "dump_id", "line_no", "line", status.alias("status"),
        F.when(~skipped, reason).alias("reason"),
        user_id.alias("user_id"), post_id.alias("post_id"), text(f[2]).alias("action"),
        time_ntz.alias("time"), gender.alias("gender"), age.alias("age"),
        text(f[6]).alias("country"), text(f[7]).alias("city"), text(f[8]).alias("os"),
        text(f[9]).alias("source"), exp_group.alias("exp_group"),
    )


PARSED_COLUMNS = ["dump_id", "line_no", *schemas.FEED_DUMP_COLUMNS]


def parsed_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "parsed").select(*PARSED_COLUMNS)


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "bad").select("dump_id", "line_no", "line", "reason")


def line_counts(classified: DataFrame) -> DataFrame:
    """Parsed, skipped and bad line counts as one row."""
    return classified.agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("parsed", "skipped", "bad")])
