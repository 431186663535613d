"""Corrections of what an ingest has loaded: faulty files withdrawn, wrongly rejected lines recovered.

They run between micro-batches. A job that was stopped is called again, before other jobs change the
quarantine; it then finishes what it began.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators import sinks
from dropwise.operators.rows import SHORT_ROW, bind_lines, conform_lines, output_row
from dropwise.plans.maintenance import remove_rows
from dropwise.plans.tables import CURRENT_PERSON_SCHEMA, as_records, latest_records
from dropwise.session import settled
from dropwise.sources.config import JobConfig, Source
from dropwise.streaming.ingest import IngestTargets

ORIGIN, LOAD = sinks.ORIGIN, sinks.LOAD_COLUMN


def loaded_rows(spark: SparkSession, location: str) -> DataFrame:
    """An output table's rows with the delivery, object and line that each came from."""
    rows = sinks.read_table(spark, location, with_origin=True)
    return rows.select("*", *[f"{ORIGIN}.{c}" for c in ("publish_time", "message_id", "object_path", "line_no")]).drop(ORIGIN)


def withdraw_files(spark: SparkSession, targets: IngestTargets, config: JobConfig, objects: DataFrame) -> None:
    """Take out what any source loaded or rejected from the lines of ``objects`` (object_path).

    Output tables, quarantine and load report then equal those of a load in which these objects had no
    lines. Each table changes in one step, and only its loads with such rows are rewritten.
    """
    gone = settled(objects.select("object_path").distinct(), "withdrawn")
    for location in [*sorted({targets.table(s.table) for s in config.sources}), targets.quarantine, targets.report]:
        rows = sinks.read_table(spark, location, with_load=True, with_origin=True)
        path = "object_path" if location == targets.report else f"{ORIGIN}.object_path"
        held = rows.select(LOAD, F.col(path).alias("object_path")).distinct().join(gone, "object_path", "left_semi")
        remove_rows(spark, location, settled(held, "held"), ["object_path"], f"withdraw-{uuid.uuid4().hex}")


def withdraw_records(spark: SparkSession, location: str, loaded: DataFrame, objects: DataFrame) -> DataFrame:
    """Correct a current-state table after ``objects`` were withdrawn.

    A record that came from one of them gives way to the latest of ``loaded`` (see ``loaded_rows``) from
    another object, or is deleted if there is none. Returns id and the new name, age, country and as_of
    (NULL if deleted) of each such record.
    """
    gone = objects.select("object_path").distinct()
    current = sinks.read_table(spark, location)
    hit = settled(current.join(gone, F.col("_object_path") == F.col("object_path"), "left_semi").select("id"), "hit")
    others = loaded.join(gone, "object_path", "left_anti").join(hit, "id", "left_semi")
    latest = settled(latest_records(as_records(others)), "latest")
    if not hit.isEmpty():
        sinks.replace_contents(current.join(hit, "id", "left_anti").unionByName(latest), location, CURRENT_PERSON_SCHEMA, "withdrawn")
    return hit.join(latest, "id", "left").select("id", "name", "age", "country", "as_of")


def split_again(rejects: DataFrame, sources: list[Source]) -> DataFrame:
    """Quarantined rows with ``values`` and the ``reason`` they have if empty last fields count.

    The reason is NULL for lines that can be loaded. Only short rows of ``sources`` change."""
    bound = bind_lines(rejects.withColumnRenamed("reason", "_was"), sources, line="raw", keep_empty=True)
    again = (F.col("_was") == SHORT_ROW) & F.col("source_key").isin([s.key for s in sources])
    return conform_lines(bound, sources).withColumn("reason", F.when(F.coalesce(again, F.lit(False)), F.col("reason")).otherwise(F.col("_was")))


def recover_short_rows(spark: SparkSession, targets: IngestTargets, config: JobConfig) -> int:
    """Load lines that were rejected as too short only because their last fields are empty.

    Each short row is split again for its source, with empty last fields kept. If its values convert, it
    goes to the output table and leaves the quarantine; if they don't, its reason becomes bad_value; if it
    is still too short, it stays. The quarantine's loads concerned are written down first, so a call after
    a crash recovers the same lines, each once. Returns the number of recoveries done (0 if there was
    nothing to recover).
    """
    location, sources = targets.quarantine, [s for s in config.sources if not s.is_json]
    plans = sinks.open_plans(spark, location, "recover-")
    if not plans:
        rejects = sinks.read_table(spark, location, with_load=True).filter(F.col("reason") == SHORT_ROW)
        loads = settled(split_again(rejects, sources).filter(~F.col("reason").eqNullSafe(F.lit(SHORT_ROW))).select(LOAD).distinct(), "loads")
        if loads.isEmpty():
            return 0
        plans = [f"recover-{uuid.uuid4().hex}"]
        sinks.planned(spark, location, plans[0], loads)
    for plan in plans:
        loads = [r[0] for r in sinks.planned(spark, location, plan, spark.createDataFrame([], f"{LOAD} string")).collect()]
        rejects = sinks.read_table(spark, location, with_load=True, with_origin=True).filter(F.col(LOAD).isin(loads))
        rejects = split_again(rejects, sources)
        recovered = rejects.filter(F.col("reason").isNull())
        found = {r.source_key for r in recovered.select("source_key").distinct().collect()}
        for s in sources:
            if s.key in found:
                # the row belongs to the load that brought the other lines of its delivery
                load = F.regexp_replace(f"{ORIGIN}.load", "quarantine$", sinks._safe(s.key))
                rows = recovered.filter(F.col("source_key") == s.key).select(*output_row(s), F.col(ORIGIN).withField("load", load).alias(ORIGIN))
                sinks.append(rows, targets.table(s.table), f"{plan}:{s.key}")
        sinks.rewrite(rejects.filter(F.col("reason").isNotNull()), location, plan, loads)
    return len(plans)
