"""Labelled rows for training classifiers: which rows are held out, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that training never sees. A null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most `rows` labelled documents, drawn evenly over ids by hash.

    Held-out ids, null labels and labels other than 0 and 1 are left out; so are documents that
    have no row. The bound keeps the model's training set the same size for any corpus.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    known = known.where(~held_out(F.col("id")) & F.col("label").isin(0, 1)).dropDuplicates(["id"])
    known = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("id")).select("text", "label")
