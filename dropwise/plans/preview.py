"""Show what a changed job configuration would load, before it goes live."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.operators.rows import output_row
from dropwise.plans.landing import Landing, plan_load
from dropwise.sources.config import JobConfig, Source


def preview_change(landing: Landing, current: JobConfig, proposed: JobConfig) -> DataFrame:
    """output_table, object_path, rows_lost and rows_gained for each file that would load other rows.

    Rows are compared whole, after conversion, and as often as they come; NULL and NaN equal
    themselves. Tables whose sources stay the same are not computed. Nothing is written but scratch
    data. Raises ConfigError if the proposal is invalid.
    """
    proposed.require_valid()

    def feeding(config: JobConfig, table: str) -> set[Source]:
        return {s for s in config.sources if s.table == table}

    tables = sorted({s.table for s in (*current.sources, *proposed.sources)})
    changed = [t for t in tables if feeding(current, t) != feeding(proposed, t)]
    counted = []
    for config, sign in ((current, 1), (proposed, -1)):
        config = config.only(*[s.key for s in config.sources if s.table in changed])
        accepted = plan_load(landing.notices, landing.store, config, persist=False).accepted()
        for s in config.sources:
            row = F.struct(*output_row(s)).alias("row")
            rows = accepted.filter(F.col("source_key") == s.key).select(F.lit(s.table).alias("output_table"), "object_path", row)
            counted.append((s.table, rows.withColumn("n", F.lit(sign))))
    parts = []
    for table in changed:
        rows = reduce(DataFrame.unionByName, [df for name, df in counted if name == table])
        surplus = rows.groupBy("output_table", "object_path", "row").agg(F.sum("n").alias("n")).filter("n != 0")
        parts.append(surplus.groupBy("output_table", "object_path").agg(
            F.sum(F.greatest("n", F.lit(0))).alias("rows_lost"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_gained")))
    if not parts:
        return landing.spark.createDataFrame([], "output_table string, object_path string, rows_lost bigint, rows_gained bigint")
    return reduce(DataFrame.unionByName, parts)
