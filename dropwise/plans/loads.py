"""Batch loads over the whole notice table and the reports built from them.

Each job plans one load of every notice (``plan_load``): extract paths, route them,
resolve objects, read lines once per delivery and source, bind and conform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.operators.resolve import FILE, MISSING
from dropwise.plans.landing import landing_load

REASONS = ("short_row", "bad_json", "bad_value")


def replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source's accepted rows from one batch run over the stored notice log:
    source_key, object_path and the bound input values as text, once per delivery."""
    return landing_load(spark, tables_dir).replay_rows()


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notice, path and line that cannot load, with its reason."""
    frames = landing_load(spark, tables_dir)
    return frames.quarantine().select("message_id", "source_key", "reason", "path", "raw")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined items per source and reason, with distinct paths and messages."""
    q = landing_load(spark, tables_dir).quarantine()
    return q.groupBy("source_key", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("path").alias("distinct_paths"),
        F.count_distinct("message_id").alias("messages"))


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: deliveries routed, objects read, lines read, accepted rows and
    rejects by reason. lines_read = accepted + short_row + bad_json + bad_value."""
    frames = landing_load(spark, tables_dir)
    keys = spark.createDataFrame([(s.key,) for s in frames.config.sources], "source_key string")
    deliveries = frames.routed.groupBy("source_key").agg(F.count(F.lit(1)).alias("deliveries"))
    m = frames.matched
    objects = (m.filter(F.col("status") == FILE).select("source_key", "object_path").distinct()
               .groupBy("source_key").agg(F.count(F.lit(1)).alias("objects")))
    missing = (m.filter(F.col("status") == MISSING).groupBy("source_key")
               .agg(F.count(F.lit(1)).alias("missing_file")))
    lines = frames.bound.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS])
    out = keys
    for part in (deliveries, objects, lines, missing):
        out = out.join(part, "source_key", "left")
    cols = ["deliveries", "objects", "lines_read", "accepted", *REASONS, "missing_file"]
    return out.select("source_key", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def object_counts(frames) -> DataFrame:
    """Per output table and object: lines appended and lines rejected, over all deliveries."""
    return (frames.bound.groupBy("output_table", "object_path")
            .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
                 F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected")))


def typed_table(spark: SparkSession, tables_dir: str, source_key: str) -> DataFrame:
    """The rows one source appends to its output table, in its output schema."""
    frames = landing_load(spark, tables_dir, keys=(source_key,))
    return frames.typed_rows(frames.config.source(source_key))


def persons_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded person rows and distinct person ids per country (exact text)."""
    t = typed_table(spark, tables_dir, "PERSON_FEED")
    per_id = t.groupBy("country", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("country").agg(F.sum("_n").cast("bigint").alias("rows_loaded"),
                                         F.count(F.lit(1)).alias("distinct_ids"))


def ledger_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded ledger balances per account and currency."""
    t = typed_table(spark, tables_dir, "LEDGER_FEED")
    return t.groupBy("account", "currency").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").cast(T.DecimalType(38, 2)).alias("balance"),
        F.max("booked_on").alias("last_booked"))


def meter_daily_kwh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded meter readings per meter and UTC day of reading."""
    t = typed_table(spark, tables_dir, "METER_FEED")
    return (t.filter(F.col("meter_id").isNotNull() & F.col("read_at").isNotNull())
            .groupBy("meter_id", F.to_date("read_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("kwh").alias("kwh_total"),
                 F.max("kwh").alias("kwh_max"),
                 F.sort_array(F.collect_set("quality")).alias("qualities")))


def approx_distinct_ids(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source: exact row count and a HyperLogLog++ estimate of distinct record ids
    (the first bound field), in bounded memory."""
    rows = landing_load(spark, tables_dir).replay_rows()
    return rows.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col("fields").getItem(0), rsd).cast("double").alias("approx_ids"))


def latest_person_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded person rows with their delivery's publish time and message id, object and
    line number: the input of a current-state merge."""
    frames = landing_load(spark, tables_dir, keys=("PERSON_FEED",))
    s = frames.config.source("PERSON_FEED")
    from dropwise.operators.rows import output_row
    return frames.accepted().select("publish_time", "message_id", "object_path", "line_no", *output_row(s))
