"""Mix sources to target weights by hierarchical budgeting.

A token budget flows down a tree of levels, such as domain, language and source. At each node the
children share it by their weights. A child can't take more than its own tokens times the allowed
epochs; what it leaves goes to its siblings first, and only what a whole subtree can't use goes to
the subtree's siblings. Each leaf then takes whole epochs of its rows, and of the last epoch, in
an order drawn from the seed, the longest prefix that its budget holds.

Everything is DataFrame operations. No step gathers a leaf's rows: running totals are taken over
4,096 slices of each leaf's order, and row by row only in the slice where the budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import settled

LEVELS = ("domain", "lang", "source")
SLICE_BITS = 12


def text_tokens(text: Column) -> Column:
    """About the number of tokens in a text: a quarter of its bytes. An empty or null text has none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def path_key(levels: Sequence[str]) -> Column:
    """A node's name as text; a null value is a value of its own."""
    return F.to_json(F.array(*(F.col(c).cast("string") for c in levels))) if levels else F.lit("[]")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Column], total: Column, epochs: int) -> DataFrame:
    """leaf, tokens and budget for each leaf.

    leaves: the level columns and `tokens`. weights: for each level, a node's weight among its
    siblings, from its level columns and `tokens`; a weight of 0 takes nothing. total: the whole
    budget, an aggregate over the leaves.
    """
    budget = leaves.groupBy(F.lit("[]").alias("node")).agg(total.cast("double").alias("budget"))
    for depth, weight in enumerate(weights, 1):
        nodes = leaves.groupBy(*levels[:depth]).agg(F.sum("tokens").alias("tokens")).select(
            path_key(levels[:depth - 1]).alias("parent"), path_key(levels[:depth]).alias("child"), "tokens",
            (F.col("tokens") * epochs).alias("room"), weight.cast("double").alias("weight"))
        family = Window.partitionBy("parent")
        by_need = family.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(float("inf")), "child")
        earlier = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        later = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        # the share for each unit of weight is largest where the children before are just full
        nodes = nodes.join(budget.select(F.col("node").alias("parent"), "budget"), "parent")
        nodes = nodes.withColumn("level", F.when(later > 0, (F.col("budget") - earlier) / later))
        share = F.col("weight") * F.coalesce(F.max("level").over(family), F.lit(0.0))
        budget = nodes.select(F.col("child").alias("node"), "tokens", F.least("room", F.greatest(share, F.lit(0.0))).alias("budget"))
    return budget.select(F.col("node").alias("leaf"), "tokens", F.floor(F.col("budget") + 1e-6).cast("long").alias("budget"))


def select_mixture(rows: DataFrame, weights: Sequence[Column], total: Column, levels: Sequence[str] = LEVELS,
                   epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The rows that the mixture takes, with all their columns and `copies`, the number of times.

    Repeated rows (of one doc_id in one leaf) are taken together or not at all. Rows without tokens
    come along with their leaf. Columns named like the helper columns `mix_*` are replaced.
    """
    tokens = text_tokens(F.col("text")) if tokens is None else tokens
    named = rows.withColumns({"mix_leaf": path_key(levels), "mix_tokens": tokens})
    leaves = settled(named.groupBy(*levels).agg(F.sum("mix_tokens").alias("tokens")), "leaves")
    size = F.greatest("tokens", F.lit(1))
    budgets = settled(leaf_budgets(leaves, levels, weights, total, epochs).select(
        F.col("leaf").alias("mix_leaf"), F.floor(F.col("budget") / size).alias("mix_full"), F.pmod("budget", size).alias("mix_rest")), "budgets")

    drawn = named.join(budgets, "mix_leaf").withColumn("mix_key", F.xxhash64(F.lit(seed), "mix_full", "doc_id"))
    drawn = drawn.withColumn("mix_slice", F.shiftrightunsigned("mix_key", 64 - SLICE_BITS))
    narrow = drawn.select("mix_leaf", "mix_rest", "mix_slice", "mix_key", "mix_tokens")
    slices = narrow.groupBy("mix_leaf", "mix_rest", "mix_slice").agg(F.sum("mix_tokens").alias("inside"))
    slices = slices.withColumn("upto", F.sum("inside").over(Window.partitionBy("mix_leaf").orderBy("mix_slice")))
    edges = slices.where(F.col("upto") > F.col("mix_rest")).groupBy("mix_leaf").agg(
        F.min(F.struct("mix_slice", (F.col("upto") - F.col("inside")).alias("before"))).alias("edge"))
    edges = settled(edges.select("mix_leaf", F.col("edge.mix_slice").alias("mix_edge"), F.col("edge.before").alias("before")), "edges")
    last = narrow.join(edges, "mix_leaf").where(F.col("mix_slice") == F.col("mix_edge"))
    last = last.withColumn("upto", F.col("before") + F.sum("mix_tokens").over(Window.partitionBy("mix_leaf").orderBy("mix_key")))
    cuts = last.where(F.col("upto") <= F.col("mix_rest")).groupBy("mix_leaf").agg(F.max("mix_key").alias("mix_last"))
    cuts = settled(edges.join(cuts, "mix_leaf", "left").select("mix_leaf", "mix_edge", "mix_last"), "cuts")

    # a leaf has no edge only if it has no tokens, and then it isn't divided
    inside = F.col("mix_edge").isNull() | (F.col("mix_slice") < F.col("mix_edge")) | (
        (F.col("mix_slice") == F.col("mix_edge")) & F.coalesce(F.col("mix_key") <= F.col("mix_last"), F.lit(False)))
    taken = drawn.join(cuts, "mix_leaf", "left").withColumn("copies", F.col("mix_full") + inside.cast("long"))
    kept = [c for c in rows.columns if c != "copies"]
    return taken.where(F.col("copies") > 0).select(*kept, "copies")


def with_domain(documents: DataFrame) -> DataFrame:
    """Documents with their domain: tables, if the text has cells between bars, or else prose."""
    return documents.withColumn("domain", F.when(F.contains("text", F.lit(" | ")), "tables").otherwise("prose"))


def balanced_weights() -> list[Column]:
    """Weights by the square root of the tokens, which lifts small domains, languages and sources."""
    return [F.sqrt("tokens")] * len(LEVELS)


def mixed_rows(documents: DataFrame) -> DataFrame:
    """A balanced mixture of the corpus's own size: the documents' rows, as often as it takes them."""
    # the whole row travels as one column, so that none of its columns is taken for one of the mixture's
    rows = with_domain(documents.withColumn("mix_row", F.struct(*documents.columns))).select("domain", "lang", "source", "doc_id", "mix_row")
    taken = select_mixture(rows, balanced_weights(), F.sum("tokens"), tokens=text_tokens(F.col("mix_row.text")))
    repeated = taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("mix_row.*")


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that a balanced mixture of the corpus's own size takes."""
    documents = with_domain(spark.read.parquet(f"{tables}/documents.parquet"))
    return select_mixture(documents, balanced_weights(), F.sum("tokens")).select("doc_id", *LEVELS, "copies")
