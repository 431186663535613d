"""The continuous ingest: a notice stream loaded micro-batch by micro-batch.

Each micro-batch runs the batch load plan (route, resolve, read, bind, conform) and
writes every source's accepted rows to its table, the rejects to the quarantine table
and per-object counts to the load report. Writes are replay-safe: each names a load id
made of the query id (kept in the checkpoint), the batch id and the target, so a batch
that is re-run after a failure or a restart replaces, never adds to, its earlier
attempt, and a new checkpoint never collides with an old one's loads.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dropwise.operators import sinks
from dropwise.operators.paths import OK
from dropwise.operators.rows import output_row
from dropwise.plans.landing import LINE_REASONS, QUARANTINE_SCHEMA, LoadFrames, plan_load
from dropwise.session import apply_runtime_conf
from dropwise.sources.config import JobConfig
from dropwise.sources.objects import TableObjectStore

REPORT_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("output_table", T.StringType()),
    T.StructField("object_path", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("path", T.StringType()),
])

WRITE_THREADS = 4
QUARANTINE_TABLE = "_quarantine"
REPORT_TABLE = "_load_report"
DELIVERY_TABLE = "_deliveries"


@dataclass
class IngestTargets:
    """Where an ingest writes: a warehouse root holding one folder per output table,
    the quarantine table, the load report and the log of loaded deliveries."""

    warehouse: str

    def table(self, name: str) -> str:
        return sinks.table_location(self.warehouse, name)

    @property
    def quarantine(self) -> str:
        return self.table(QUARANTINE_TABLE)

    @property
    def report(self) -> str:
        return self.table(REPORT_TABLE)

    @property
    def deliveries(self) -> str:
        return self.table(DELIVERY_TABLE)


def create_targets(spark: SparkSession, config: JobConfig, targets: IngestTargets,
                   partition_by: dict | None = None) -> None:
    """Create every output table from its output schema, plus quarantine, report and delivery log."""
    for s in config.sources:
        extra = (partition_by or {}).get(s.key)
        schema = s.output_schema.struct()
        if extra:
            schema = T.StructType(list(schema.fields) + [extra[1]])
        sinks.create_table(spark, targets.table(s.table), schema, (extra[1].name,) if extra else ())
    sinks.create_table(spark, targets.quarantine, QUARANTINE_SCHEMA)
    sinks.create_table(spark, targets.report, REPORT_SCHEMA)
    sinks.create_table(spark, targets.deliveries, DELIVERY_SCHEMA)


def origin(load_id: str) -> F.Column:
    """Where a bound line came from, for the hidden column of the table that ``load_id`` goes to."""
    known = {"load": F.lit(sinks._safe(load_id))}
    return F.struct(*[known.get(f.name, F.col(f.name)).alias(f.name) for f in sinks.ORIGIN_TYPE.fields]).alias(sinks.ORIGIN)


class RejectedInputError(RuntimeError):
    """Raised in ``on_error="fail"`` mode when a batch holds an unloadable item."""


def load_batch(notices: DataFrame, store: TableObjectStore, config: JobConfig, targets: IngestTargets,
               load_tag: str, prefix: str = "", partition_by: dict | None = None,
               on_error: str = "quarantine", rollups: dict | None = None, log_deliveries: bool = True) -> None:
    """Load one batch of notices into the targets under ``load_tag`` (replay-safe).

    ``partition_by`` maps a source key to (column expression, field) for tables written
    partitioned by a derived column, such as the notice's publication day. With
    ``on_error="fail"`` the batch fails on its first reject, before any table is written.
    ``rollups`` maps a source key to (location, schema, partial) for reports rolled up from
    the rows this batch appends to that source's table, written under the same load tag.
    ``log_deliveries`` records the batch's notices for sources that are added later.
    """
    write_load(plan_load(notices, store, config, prefix), targets, load_tag, partition_by, on_error, rollups, log_deliveries)


def write_load(frames: LoadFrames, targets: IngestTargets, load_tag: str, partition_by: dict | None = None,
               on_error: str = "quarantine", rollups: dict | None = None, log_deliveries: bool = False) -> None:
    """Write a planned load to the targets (see ``load_batch``) and release what it persisted."""
    config = frames.config
    if on_error == "fail":
        first = frames.quarantine().limit(1).collect()
        if first:
            frames.release()
            r = first[0]
            raise RejectedInputError(f"{r.reason} from message {r.message_id} (source {r.source_key}): "
                                     f"{r.path or ''} {(r.raw or '')[:200]}")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    writes = []
    loaded = {r.source_key for r in frames.accepted().select("source_key").distinct().collect()}
    for s in config.sources:
        if s.key not in loaded:
            continue
        rows = frames.accepted().filter(F.col("source_key") == s.key)
        cols = output_row(s)
        extra = (partition_by or {}).get(s.key)
        if extra:
            cols = cols + [extra[0].alias(extra[1].name)]
        typed = rows.select(*cols, origin(f"{load_tag}:{s.key}"))
        writes.append((typed, targets.table(s.table), f"{load_tag}:{s.key}"))
        for loc, schema, partial in ([(rollups or {}).get(s.key)] if (rollups or {}).get(s.key) else []):
            sinks.create_table(typed.sparkSession, loc, schema)
            writes.append((partial(typed), loc, f"{load_tag}:{s.key}:rollup"))
    rejects = frames.quarantine().select(*QUARANTINE_SCHEMA.fieldNames(), origin(f"{load_tag}:quarantine"))
    writes.append((rejects, targets.quarantine, f"{load_tag}:quarantine"))
    writes.append((frames.object_report(), targets.report, f"{load_tag}:report"))
    if log_deliveries:
        taken = frames.extracted.filter(F.col("status") == OK).select(*DELIVERY_SCHEMA.fieldNames())
        writes.append((taken, targets.deliveries, f"{load_tag}:deliveries"))
    try:
        # The writes are independent (one table each), so they run as concurrent Spark
        # jobs over the persisted batch; each commits its own load id.
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            for f in [pool.submit(sinks.append, df, loc, tag) for df, loc, tag in writes]:
                f.result()
    finally:
        frames.release()


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    return json.loads(sinks._read_text(spark, f"{checkpoint}/metadata"))["id"]


def committed_batches(spark: SparkSession, checkpoint: str) -> tuple[str, list[int]]:
    """The tag of an ingest's loads and the micro-batches that it has finished."""
    return _query_id(spark, checkpoint), [int(n) for n in sinks._list_names(spark, f"{checkpoint}/commits") if n.isdigit()]


class IngestStream:
    """A foreachBatch ingest of a notice stream into per-source tables."""

    def __init__(self, spark: SparkSession, store: TableObjectStore, config: JobConfig, targets: IngestTargets,
                 checkpoint: str, prefix: str = "", partition_by: dict | None = None,
                 on_error: str = "quarantine", rollups: dict | None = None):
        config.require_valid()
        self.on_error = on_error
        self.rollups = rollups
        self.spark, self.store, self.config, self.targets = spark, store, config, targets
        self.checkpoint, self.prefix, self.partition_by = checkpoint, prefix, partition_by
        self._tag: str | None = None
        self.batches_run = 0

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._tag is None:
            self._tag = _query_id(self.spark, self.checkpoint)
        self.store = self.store.latest()  # notices name objects stored since the last batch
        load_batch(batch, self.store, self.config, self.targets, f"{self._tag}:{batch_id}", self.prefix,
                   self.partition_by, self.on_error, self.rollups)
        self.batches_run += 1

    def start(self, notices: DataFrame, available_now: bool = True) -> StreamingQuery:
        apply_runtime_conf(self.spark)
        create_targets(self.spark, self.config, self.targets, self.partition_by)
        writer = (notices.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an availableNow query has drained its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def object_counts(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Per output table and object: lines appended and lines rejected, from the report."""
    rep = sinks.read_table(spark, targets.report)
    return (rep.groupBy("output_table", "object_path")
            .agg(F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
                 F.sum("rows_rejected").cast("bigint").alias("rows_rejected")))


def table_counts(spark: SparkSession, targets: IngestTargets, config: JobConfig) -> DataFrame:
    """Per output table and object: the rows that the table now holds and the lines in quarantine."""
    counted = None
    for table in sorted({s.table for s in config.sources}):
        rows = sinks.read_table(spark, targets.table(table), with_origin=True)
        part = rows.select(F.lit(table).alias("output_table"), f"{sinks.ORIGIN}.object_path", F.lit(1).alias("loaded"), F.lit(0).alias("rejected"))
        counted = part if counted is None else counted.unionByName(part)
    rejects = sinks.read_table(spark, targets.quarantine).filter(F.col("reason").isin(*LINE_REASONS))
    rejects = rejects.join(F.broadcast(config.routes_frame(spark)), "source_key").select(
        "output_table", F.col("path").alias("object_path"), F.lit(0).alias("loaded"), F.lit(1).alias("rejected"))
    return (counted.unionByName(rejects).groupBy("output_table", "object_path")
            .agg(F.sum("loaded").alias("rows_loaded"), F.sum("rejected").alias("rows_rejected")))


def source_latency(spark: SparkSession, targets: IngestTargets, config: JobConfig) -> DataFrame:
    """Per source: deliveries with accepted rows, their rows, the first and last commit, and the least,
    mean and greatest time in seconds from a notice's publication until its rows could be read."""
    loads = None
    for table in sorted({s.table for s in config.sources}):
        location = targets.table(table)
        rows = sinks.read_table(spark, location, with_origin=True).select(f"{sinks.ORIGIN}.*")
        part = rows.groupBy("source_key", "load", "delivery", "publish_time").agg(F.count("*").alias("rows"))
        part = part.join(sinks.commit_times(spark, location), "load")
        loads = part if loads is None else loads.unionByName(part)
    latency = (F.unix_micros("committed_at") - F.unix_micros("publish_time")) / 1e6
    return loads.withColumn("latency", latency).groupBy("source_key").agg(
        F.count("*").alias("deliveries"), F.sum("rows").alias("rows_loaded"),
        F.min("committed_at").alias("first_commit"), F.max("committed_at").alias("last_commit"),
        F.min("latency").alias("min_latency"), F.avg("latency").alias("avg_latency"), F.max("latency").alias("max_latency"))


def hourly_source_counts(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Per source and hour of notice publication: accepted rows, rejects (short_row,
    bad_json, bad_value, missing_file) and missing files, from the ingest's report and
    quarantine tables, which grow with every micro-batch."""
    rep = (sinks.read_table(spark, targets.report)
           .select(F.date_trunc("hour", "publish_time").alias("window_start"), "source_key",
                   F.col("rows_loaded").alias("accepted"), F.col("rows_rejected").alias("rejected"),
                   F.lit(0).cast("bigint").alias("missing_file")))
    miss = (sinks.read_table(spark, targets.quarantine).filter(F.col("reason") == "missing_file")
            .select(F.date_trunc("hour", "publish_time").alias("window_start"), "source_key",
                    F.lit(0).cast("bigint").alias("accepted"), F.lit(1).cast("bigint").alias("rejected"),
                    F.lit(1).cast("bigint").alias("missing_file")))
    return (rep.unionByName(miss).groupBy("window_start", "source_key")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("accepted", "rejected", "missing_file")]))
