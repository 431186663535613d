"""The full history of each person's record, corrected by late notices.

A history table holds every state that was announced: what a record said at a time of publication.
Consecutive states that say the same are one version, valid until the next version starts. States are
kept, since a late notice can divide a version or join two. The table is partitioned into buckets of
ids; new loads rewrite only the buckets they touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.operators import sinks
from dropwise.plans.loads import latest_person_rows
from dropwise.session import fresh_folder, settled

RECORD = ("name", "age", "country")
#: Buckets of a history table. One load rewrites at least one bucket.
BUCKETS = 256

HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), *[T.StructField(c, T.StringType()) for c in RECORD],
    T.StructField("seen_at", T.TimestampType()), T.StructField("message_id", T.LongType()),
    T.StructField("object_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("starts", T.BooleanType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("bucket", T.IntegerType())])


def beside(rows: DataFrame, value: Column, name: str, step: int) -> DataFrame:
    """Add ``value`` of the same id's state before (step -1) or after (step 1) each one.

    States are compared within days first; the last (first) state of each day then serves the next
    (previous) day. So an id with very many states is not ordered by one task.
    """
    day = F.date_trunc("day", "seen_at")
    order, reach = (F.asc, F.max_by) if step < 0 else (F.desc, F.min_by)
    rows = rows.withColumn("_day", day).withColumn("_value", value)
    edge = rows.groupBy("id", "_day").agg(reach("_value", "seen_at").alias("_edge"))
    edge = edge.withColumn("_other", F.lag("_edge").over(Window.partitionBy("id").orderBy(order("_day")))).drop("_edge")
    near = F.lag("_value").over(Window.partitionBy("id", "_day").orderBy(order("seen_at")))
    return rows.withColumn("_near", near).join(edge, ["id", "_day"]).withColumn(name, F.coalesce("_near", "_other")).drop("_day", "_value", "_near", "_other")


def versions(states: DataFrame) -> DataFrame:
    """Mark which states start a version and until when these are valid."""
    record = F.struct(*RECORD)
    known = beside(states, record, "_before", -1)
    known = known.withColumn("starts", F.col("_before").isNull() | (F.col("_before") != record)).drop("_before")
    starts = beside(known.filter("starts"), F.col("seen_at"), "valid_to", 1)
    rest = known.filter("NOT starts").withColumn("valid_to", F.lit(None).cast("timestamp"))
    return starts.unionByName(rest)


def extend_history(rows: DataFrame, location: str) -> None:
    """Add loaded rows (id, name, age, country, publish_time, message_id, object_path, line_no).

    Of rows with equal id and publish_time the last by message, object and line counts. Rows may come
    in any order and repeatedly.
    """
    spark = rows.sparkSession
    sinks.create_table(spark, location, HISTORY_SCHEMA, ("bucket",))
    new = rows.withColumnRenamed("publish_time", "seen_at").withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int"))
    order, kept = F.struct("message_id", "object_path", "line_no"), ("message_id", "object_path", "line_no", *RECORD)

    def last(states: DataFrame) -> DataFrame:
        return states.groupBy("bucket", "id", "seen_at").agg(F.max_by(F.struct(*kept), order).alias("_s")).select("bucket", "id", "seen_at", "_s.*")

    new = settled(last(new), "states")
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most BUCKETS values
    if touched:
        old = sinks.read_table(spark, location).filter(F.col("bucket").isin(touched)).select(*new.columns)
        states = new if old.isEmpty() else settled(last(old.unionByName(new)), "states")
        changed = versions(states)
        sinks.rewrite(changed.repartition("bucket", F.pmod(F.xxhash64("id"), F.lit(4))), location, f"history-{uuid.uuid4().hex}", [], touched)


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """One row per version: id, name, age, country, valid_from, valid_to (NULL for the latest)."""
    rows = sinks.read_table(spark, location).filter("starts")
    return rows.select("id", *RECORD, F.col("seen_at").alias("valid_from"), "valid_to")


def person_history(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Every version of each loaded person record with its period.

    The notices come in two loads that overlap in time, as when half of them are late.
    """
    location = location or fresh_folder(spark, "person-history")
    rows = settled(latest_person_rows(spark, tables_dir), "person-rows")
    late = F.col("message_id") % 2 == 0
    extend_history(rows.filter(~late), location)
    extend_history(rows.filter(late), location)
    return read_history(spark, location)
