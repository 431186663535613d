"""Reading the lines of resolved objects, once per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.operators.joins import bounded_broadcast, hot_keys, salted_join

# Width of a line-number block when ranking lines within an object; a block is ranked by
# one task, and only per-block counts are summed per object.
RANK_BLOCK = 65_536


def _keep_line() -> F.Column:
    vanishing = (F.col("line_no") == F.col("drop_line_no")) & (F.col("line") == "")
    return ~F.coalesce(vanishing, F.lit(False))


def join_lines(lines: DataFrame, keyed: DataFrame, catalog: DataFrame, written: bool = False) -> DataFrame:
    """Inner join of the line table with rows keyed by ``object_path``.

    The keyed side is broadcast when its row count is within the limit, so the line table
    is read in place with no shuffle. Otherwise both sides are shuffled on the object
    path, with the objects that hold a large share of all lines salted on ``line_no``.
    ``written`` says that ``keyed`` is a written table, not a plan to compute.
    """
    small = bounded_broadcast(keyed, written=written)
    if small is not None:
        return lines.join(small, "object_path", "inner")
    hot = hot_keys(catalog.select("object_path", "line_rows"), "object_path", "line_rows")
    return salted_join(lines, keyed, "object_path", hot, "line_no")


def delivered_lines(deliveries: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every line of every object in ``deliveries`` (a written table of rows of status file
    carrying ``object_path`` and ``drop_line_no``), once per row: the row's columns plus
    ``line_no`` and ``line``. No line is trimmed, dropped or merged, except the empty last
    line of an object without a final line end, which does not exist when read."""
    joined = join_lines(lines, deliveries, catalog, written=True)
    return joined.filter(_keep_line())


def rank_lines(lines: DataFrame, block: int = RANK_BLOCK) -> DataFrame:
    """Add ``position``: the 1-based rank of ``line_no`` within its object.

    Lines are ranked inside fixed-width line-number blocks (one window per block, so a
    huge object spreads over many tasks), and each block is offset by the line counts of
    the object's earlier blocks.
    """
    b = lines.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block)))
    b = b.withColumn("_r", F.row_number().over(Window.partitionBy("object_path", "_blk").orderBy("line_no")))
    counts = b.groupBy("object_path", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.partitionBy("object_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (b.join(offsets.select("object_path", "_blk", "_off"), ["object_path", "_blk"])
            .withColumn("position", (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_blk", "_r", "_off"))


def object_lines_as_read(objects: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of the objects listed in ``objects`` (distinct ``object_path`` values) as
    they read, with ``position``."""
    keyed = objects.select("object_path").distinct().join(
        catalog.select("object_path", "drop_line_no"), "object_path")
    return rank_lines(join_lines(lines, keyed, catalog).filter(_keep_line()).drop("drop_line_no"))
