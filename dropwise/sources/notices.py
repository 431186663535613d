"""Notice sources: the topic as a table, as a stream, or as a stored text log.

A notice ("file arrived" message) has a message id, a publish time, optional message
attributes and a body, normally JSON ``{"event": {"bucket": ..., "name": ..., ...}}``.
The schema is declared, never inferred, so a stream can start before any data arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("objectGeneration", T.StringType()),
    T.StructField("bucketId", T.StringType()),
    T.StructField("objectId", T.StringType()),
])

NOTICE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("body", T.StringType()),
])


def read_notice_table(spark: SparkSession, path: str) -> DataFrame:
    """The topic export as a bounded table (one row per delivery)."""
    return spark.read.schema(NOTICE_SCHEMA).parquet(path)


def read_notice_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int = 1,
                       fmt: str = "parquet") -> DataFrame:
    """The topic as an unbounded stream of deliveries from an inbox folder of message files.

    The message schema is declared; ``max_files_per_trigger`` bounds how much each
    micro-batch takes (each inbox file holds a bounded number of messages). Any streaming
    DataFrame with the same columns, such as one from a message bus connector, plugs into
    the same downstream functions.
    """
    return (spark.readStream.schema(NOTICE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .format(fmt).load(inbox))


def read_notice_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored text log of notice bodies, one message per line, as a bounded table with
    one ``value`` row per line (nothing parsed, dropped or merged)."""
    return spark.read.text(path)


def log_as_notices(log: DataFrame) -> DataFrame:
    """Shape a text log like the topic: the line becomes the body; ids are unknown."""
    return log.select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.lit(None).cast("timestamp").alias("publish_time"),
        F.lit(None).cast(ATTRIBUTES).alias("attributes"),
        F.col("value").alias("body"),
    )
