"""Changes to tables that an ingest has loaded.

Each job leaves the tables as one step of ``sinks`` at a time, so readers never see half of it, and
can be started again after a crash: it then finishes what it began. They run between micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.conversions import conversion_failed, convert
from dropwise.operators import sinks
from dropwise.operators.paths import OK
from dropwise.operators.resolve import MISSING
from dropwise.operators.rows import BAD_VALUE
from dropwise.plans.landing import MISSING_FILE, QUARANTINE_SCHEMA, no_notices, plan_deliveries, route_deliveries
from dropwise.session import settled
from dropwise.sources.config import JobConfig, Source
from dropwise.streaming.ingest import DELIVERY_SCHEMA, IngestTargets, committed_batches, create_targets, write_load

ORIGIN, LOAD = sinks.ORIGIN, sinks.LOAD_COLUMN


def _loads_with(rows: DataFrame) -> list[str]:
    """The loads that hold any of the rows: one name for each, as the table's folder lists them."""
    return [r[0] for r in rows.select(LOAD).distinct().collect()]


def remove_rows(spark: SparkSession, location: str, removed: DataFrame, on: list[str], change_id: str) -> bool:
    """Take rows out of a table, rewriting only the loads that hold them.

    removed: ``dropwise_load`` and the columns ``on``, which may be fields of the rows' origin or of the
    table. Returns False if there is nothing to remove."""
    loads = _loads_with(removed)
    if not loads:
        return False
    rows = sinks.read_table(spark, location, with_load=True, with_origin=True).filter(F.col(LOAD).isin(loads))
    columns = [f"{ORIGIN}.{c}" if c in sinks.ORIGIN_TYPE.fieldNames() and c not in rows.columns else c for c in on]
    keys = removed.select(LOAD, *[F.col(c).alias(f"_{c}") for c in on]).distinct()
    same = F.col(f"_{LOAD}") == rows[LOAD]
    for name, column in zip(on, columns):
        same = same & F.col(column).eqNullSafe(F.col(f"_{name}"))
    return sinks.rewrite(rows.join(keys.withColumnRenamed(LOAD, f"_{LOAD}"), same, "left_anti"), location, change_id, loads)


def remove_repeated_loads(spark: SparkSession, targets: IngestTargets, config: JobConfig) -> DataFrame:
    """Keep the rows of one load of each object and source, and take out those of all others.

    Objects are loaded again when they are announced or delivered again. Returns rows_kept and
    rows_removed for each output_table and object_path.
    """
    report = None
    for table in sorted({s.table for s in config.sources}):
        location = targets.table(table)
        rows = sinks.read_table(spark, location, with_load=True, with_origin=True).filter(F.col(ORIGIN).isNotNull())
        loads = rows.groupBy(LOAD, *[f"{ORIGIN}.{c}" for c in ("source_key", "object_path", "load", "delivery")]).agg(F.count("*").alias("rows"))
        loads = settled(loads, "loads")
        kept = loads.groupBy("source_key", "object_path").agg(F.min(F.struct("load", "delivery")).alias("kept"))
        loads = settled(loads.join(kept, ["source_key", "object_path"]).withColumn("stays", F.struct("load", "delivery") == F.col("kept")), "loads")
        remove_rows(spark, location, loads.filter("NOT stays"), ["source_key", "object_path", "load", "delivery"], f"repeats-{uuid.uuid4().hex}")
        counts = loads.groupBy(F.lit(table).alias("output_table"), "object_path").agg(
            F.sum(F.when(F.col("stays"), F.col("rows")).otherwise(0)).alias("rows_kept"),
            F.sum(F.when(F.col("stays"), 0).otherwise(F.col("rows"))).alias("rows_removed"))
        report = counts if report is None else report.unionByName(counts)
    return report


def retry_missing_files(spark: SparkSession, targets: IngestTargets, config: JobConfig, store) -> int:
    """Load the files of missing_file rejects that are stored by now, each for the source it names.

    Rejects whose object exists leave the quarantine, also if it is empty or a folder. What is retried
    is written down first. If the job stops at any point, the next call finishes the same rejects:
    their load is skipped if it was committed, and only then do they leave. Returns the number of
    retries done.
    """
    location, done = targets.quarantine, 0
    while True:
        plans = sinks.open_plans(spark, location, "retry-")
        if not plans:
            rejects = sinks.read_table(spark, location, with_load=True).filter(F.col("reason") == MISSING_FILE)
            found = store.resolve(rejects.select(LOAD, "message_id", "publish_time", "source_key", "path")).filter(F.col("status") != MISSING)
            found = settled(found.select(LOAD, "message_id", "publish_time", "source_key", "path"), "found")
            if found.isEmpty():
                return done
            plans = [f"retry-{uuid.uuid4().hex}"]
            sinks.planned(spark, location, plans[0], found)
        for plan in plans:
            rejects = sinks.planned(spark, location, plan, spark.createDataFrame([], DELIVERY_SCHEMA))
            routed = rejects.join(F.broadcast(config.routes_frame(spark)), "source_key").select(
                "message_id", "publish_time", "path", "source_key", "output_table")
            write_load(plan_deliveries(no_notices(spark), routed, store, config), targets, plan)
            remove_rejects(spark, location, rejects, plan)
            done += 1


def remove_rejects(spark: SparkSession, location: str, rejects: DataFrame, change_id: str) -> None:
    """Take missing_file rejects out of the quarantine."""
    missing = rejects.select(LOAD, "source_key", "path", F.lit(MISSING_FILE).alias("reason"))
    remove_rows(spark, location, missing, ["source_key", "path", "reason"], change_id)


def onboard_source(spark: SparkSession, targets: IngestTargets, config: JobConfig, key: str, store, checkpoint: str) -> None:
    """Load all deliveries that the ingest has taken so far for a source that it didn't know.

    config: the new configuration, with the source. A micro-batch that was interrupted is left out,
    since it runs again with the new configuration. The deliveries are written down first, so a
    repeated call loads the same ones and adds nothing.
    """
    create_targets(spark, config, targets)
    taken = sinks.read_table(spark, targets.deliveries, with_load=True)
    tag, batches = committed_batches(spark, checkpoint)
    running = sinks._safe(f"{tag}:{max(batches, default=-1) + 1}:deliveries")
    taken = taken.filter(F.substring_index(LOAD, "~", 1) != running).drop(LOAD)
    taken = sinks.planned(spark, targets.deliveries, f"onboard-{key}", taken).withColumn("status", F.lit(OK))
    source = config.only(key)
    routed = route_deliveries(taken, source)
    write_load(plan_deliveries(no_notices(spark), routed, store, source), targets, f"onboard-{key}")


def evolve_table(spark: SparkSession, targets: IngestTargets, source: Source, lines: DataFrame) -> None:
    """Give a source's output table the source's (new) output schema.

    Rows already loaded are converted by the rules for loading: columns are matched by name, new ones
    are NULL, and rows with a value that fails go to the quarantine as bad_value with their line.
    lines: object_path, line_no and line of the stored files. Readers see the old table with its
    schema or the new one. After a crash the next call finishes the change; once done it does nothing.
    """
    location, schema = targets.table(source.table), source.output_schema.struct()
    old = sinks.table_schema(spark, location)
    if old == schema:
        return
    rows = sinks.read_table(spark, location, with_origin=True)
    texts = {f.name: F.col(f.name).cast("string") for f in old.fields}
    failed = F.lit(False)
    columns = []
    for field in schema.fields:
        text = texts.get(field.name)
        same = field.name in texts and old[field.name].dataType == field.dataType
        if text is not None and not same:
            failed = failed | conversion_failed(text, field.dataType)
        value = F.col(field.name) if same else F.lit(None) if text is None else convert(text, field.dataType)
        columns.append(value.cast(field.dataType).alias(field.name))
    bad = rows.filter(failed).select(ORIGIN, f"{ORIGIN}.*").join(lines.select("object_path", "line_no", F.col("line").alias("raw")), ["object_path", "line_no"], "left")
    bad = bad.withColumns({"reason": F.lit(BAD_VALUE), "path": F.col("object_path")}).select(*QUARANTINE_SCHEMA.fieldNames(), ORIGIN)
    sinks.append(bad, targets.quarantine, f"evolve:{source.table}:{sinks.current_version(spark, location)}")
    sinks.replace_contents(rows.filter(~failed).select(*columns, ORIGIN), location, schema, "evolved")
