"""Load files that no source's matcher takes, such as hand uploads, by what they hold."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators import sinks
from dropwise.operators.resolve import FILE
from dropwise.plans.discovery import guess_unrouted
from dropwise.plans.landing import no_notices, plan_files
from dropwise.session import settled
from dropwise.sources.config import JobConfig
from dropwise.sources.objects import TableObjectStore
from dropwise.streaming.ingest import IngestTargets, create_targets, write_load

#: Table of a warehouse that remembers which files were loaded by their content.
ADOPTED_TABLE = "_adopted"
PLAN = "adopt-"


def with_uploads(store: TableObjectStore, uploads: DataFrame) -> TableObjectStore:
    """The store with files that it doesn't list. uploads: their object_path, line_no and line.

    All their lines count, since nothing says that the last one is not a line."""
    files = uploads.select("object_path").distinct().withColumns({
        "stored_time": F.lit(None).cast("timestamp"), "line_end": F.lit("\n"), "final_newline": F.lit(True)})
    return TableObjectStore(store.objects.unionByName(files), store.lines.unionByName(uploads.select("object_path", "line_no", "line")))


def adopt_files(spark: SparkSession, targets: IngestTargets, config: JobConfig, store: TableObjectStore) -> int:
    """Load each unrouted file with a proposed source as if it had been routed there.

    Lines that can't be loaded go to the quarantine. Rows have no message and no publication time, for
    the files need no notice. A file is loaded once: later calls skip it, also if its source's profile
    has changed since. The files of a call are written down first, so a call after a crash finishes
    them, each row once. Returns the number of loads done (0 if no file was new).
    """
    create_targets(spark, config, targets)
    location = targets.table(ADOPTED_TABLE)
    sinks.create_table(spark, location, spark.createDataFrame([], "object_path string, source_key string").schema)
    plans = [p for p in sinks.open_plans(spark, location, PLAN) if not sinks.is_committed(spark, location, p)]
    if not plans:
        guessed = guess_unrouted(store.lines, config).filter(F.col("proposed_source").isNotNull())
        guessed = guessed.join(sinks.read_table(spark, location), "object_path", "left_anti")
        guessed = settled(guessed.select("object_path", F.col("proposed_source").alias("source_key")), "guessed")
        if guessed.isEmpty():
            return 0
        plans = [f"{PLAN}{uuid.uuid4().hex}"]
        sinks.planned(spark, location, plans[0], guessed)
    for plan in plans:
        files = sinks.planned(spark, location, plan, sinks.read_table(spark, location))
        known = store.catalog().select("object_path", *store.carry).join(files, "object_path")
        known = known.join(F.broadcast(config.routes_frame(spark).select("source_key", "output_table")), "source_key").select(
            F.lit(None).cast("bigint").alias("message_id"), F.lit(None).cast("timestamp").alias("publish_time"),
            F.col("object_path").alias("path"), "source_key", "output_table", "object_path", F.lit(FILE).alias("status"), *store.carry)
        write_load(plan_files(no_notices(spark), known, known, store, config), targets, plan)
        sinks.append(files, location, plan)
    return len(plans)


def adopted_counts(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """output_table, object_path, rows_loaded and rows_rejected of all files loaded by their content."""
    report = sinks.read_table(spark, targets.report, with_load=True)
    return report.filter(F.col(sinks.LOAD_COLUMN).startswith(PLAN)).select("output_table", "object_path", "rows_loaded", "rows_rejected")
