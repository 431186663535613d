"""Rolling reports over streams.

A rollup stream keeps no unbounded in-memory state: each micro-batch aggregates its own
rows into partial results (counts, sums, maxima, mergeable sketches, or distinct keys)
and appends them replay-safely to a table; reading the report merges the partials. So
every row counts however late it arrives, a re-run batch replaces its own partials, and
reports are current while the stream runs.

De-duplication of redelivered messages uses Spark's ``dropDuplicatesWithinWatermark``
with the watermark on the arrival (micro-batch) time: its state is bounded in time, and
a message published long ago but delivered late is never taken for late data.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dropwise.operators import sinks
from dropwise.operators.paths import OK, extract_object_path
from dropwise.session import apply_runtime_conf


class RollupStream:
    """foreachBatch(partial aggregate -> replay-safe append) into one table."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType,
                 partial: Callable[[DataFrame], DataFrame], checkpoint: str, label: str = "rollup"):
        self.spark, self.location, self.schema = spark, location, schema
        self.partial, self.checkpoint, self.label = partial, checkpoint, label
        self._tag: str | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._tag is None:
            self._tag = json.loads(sinks._read_text(self.spark, f"{self.checkpoint}/metadata"))["id"]
        sinks.append(self.partial(batch), self.location, f"{self._tag}:{batch_id}:{self.label}", self.schema)

    def start(self, stream: DataFrame) -> StreamingQuery:
        apply_runtime_conf(self.spark)
        sinks.create_table(self.spark, self.location, self.schema)
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())


def copy_stream(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write a stream to a Parquet folder with Spark's exactly-once file sink."""
    return (stream.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def dedupe_messages(notices: DataFrame, keep_for: str = "7 days") -> DataFrame:
    """Drop redeliveries: keep each message id once. State for a message id is kept for
    ``keep_for`` of arrival time, so a copy arriving hours or days later is still dropped."""
    return (notices.withColumn("_arrival", F.current_timestamp())
            .withWatermark("_arrival", keep_for)
            .dropDuplicatesWithinWatermark(["message_id"])
            .drop("_arrival"))


# Notice deliveries and distinct messages per hour of publication and bucket.
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("bucket", T.StringType()),
    T.StructField("deliveries", T.LongType()), T.StructField("messages", T.LongType())])


def hourly_partial(count_as: str) -> Callable[[DataFrame], DataFrame]:
    """Per-batch counts per hour window and bucket, into the ``count_as`` column."""
    def partial(batch: DataFrame) -> DataFrame:
        ex = extract_object_path(batch)
        counts = (ex.groupBy(F.window("publish_time", "1 hour").start.alias("window_start"), "bucket")
                  .agg(F.count(F.lit(1)).alias("_n")))
        other = "messages" if count_as == "deliveries" else "deliveries"
        return counts.select("window_start", "bucket", F.col("_n").alias(count_as), F.lit(0).cast("bigint").alias(other))
    return partial


def read_hourly(spark: SparkSession, location: str) -> DataFrame:
    return (sinks.read_table(spark, location).groupBy("window_start", "bucket")
            .agg(F.sum("deliveries").cast("bigint").alias("deliveries"), F.sum("messages").cast("bigint").alias("messages")))


# Daily deliveries of ok paths and a mergeable HyperLogLog sketch of distinct paths.
DAILY_PATHS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("deliveries", T.LongType()),
    T.StructField("sketch", T.BinaryType())])


def daily_paths_partial(batch: DataFrame) -> DataFrame:
    ok = extract_object_path(batch).filter(F.col("status") == OK)
    return ok.groupBy(F.to_date("publish_time").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.hll_sketch_agg("path", 14).alias("sketch"))


def read_daily_paths(spark: SparkSession, location: str) -> DataFrame:
    t = sinks.read_table(spark, location)
    return t.groupBy("day").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_paths"))


# Device readings per hour of their own timestamp and status, kept per device so the
# distinct-device count merges exactly.
DEVICE_HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("device_id", T.LongType()), T.StructField("readings", T.LongType()),
    T.StructField("temp_sum", T.DoubleType()), T.StructField("temp_n", T.LongType()),
    T.StructField("temp_max", T.DoubleType())])


def device_hourly_partial(batch: DataFrame) -> DataFrame:
    rows = batch.filter(F.col("ts").isNotNull())
    return rows.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "status", "device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_n"), F.max("temp_c").alias("temp_max"))


def read_device_hourly(spark: SparkSession, location: str) -> DataFrame:
    t = sinks.read_table(spark, location)
    per_device = t.groupBy("window_start", "status", "device_id").agg(
        F.sum("readings").alias("readings"), F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_n").alias("temp_n"), F.max("temp_max").alias("temp_max"))
    return per_device.groupBy("window_start", "status").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.count("device_id").alias("devices"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("avg_temp_c"),
        F.max("temp_max").alias("max_temp_c"))
