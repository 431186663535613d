"""Turn a raw corpus into training tokens, stage by stage.

Each stage takes (spark, docs, tables) and returns the rows that go on, with the columns of
`documents`; the last one returns where each document's tokens are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropwise.llm import jaccard_join, mixture, phrase_index, token_store, toxicity
from dropwise.llm.tables import settled


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return jaccard_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return phrase_index.without_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixture.mixed_rows(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return token_store.store_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
