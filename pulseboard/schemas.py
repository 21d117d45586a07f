"""Declared schemas of the input logs and of the stored tables.

Reading with a declared schema keeps jobs independent of what a file's footer
or a text header claims, and lets Spark prune columns before it reads them.
"""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
])

FEED_DUMPS = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("group_a", T.IntegerType()),
    T.StructField("group_b", T.IntegerType()),
])

DAILY_CUBE = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("messages_received", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("users_received", T.LongType()),
    T.StructField("users_sent", T.LongType()),
])

OUTBOX = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

# Column order of a feed export line, as written in each dump's header.
FEED_DUMP_COLUMNS = ["user_id", "post_id", "action", "time", "gender", "age",
                     "country", "city", "os", "source", "exp_group"]
