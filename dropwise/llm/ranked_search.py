"""Rank a corpus for each of a set of query texts, scoring equal bags of words once.

Only words of the query texts can add to a score. Restricted to these, many documents become the
same bag of words: copies, form letters, short texts. The search therefore runs in four steps:

1. Each document becomes its length and its bag: how often it holds each word of the queries.
2. Documents with the same bag and the same length term `m` are one class. Classes are found by a
   hash and confirmed on the whole bag.
3. Each class is scored once for each query. A document of a query's k best lies in one of the k
   classes that come first by score and smallest doc_id, so no task keeps more than those.
4. Only these classes are expanded to their documents, by ascending doc_id.

The query texts are worked off in blocks of bounded size; the documents of a class never meet in one
task. Words are known by 64-bit hashes.

The score of a document for a query is the sum over the query's different words of
w * ((1000000000 * tf) div (1000 * tf + 8 * m)), where w = floor(1000 * ln((2N + 2) / (2df + 1)))
and m = 10 + (90 * n * N) div L: N documents with words hold L words in all, the document holds n,
df documents hold the word and the document holds it tf times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import settled
from .words import NOT_ALPHANUMERIC, WordHasher, text_blocks

#: Bytes of query texts that are searched at once. Their words are sent to every task.
BLOCK_BYTES = 16 << 20


def query_words(texts: pa.Array) -> list[np.ndarray]:
    """The different words of each text, as hashes."""
    hasher, found = WordHasher(NOT_ALPHANUMERIC), []
    for _, data, offsets in text_blocks(texts):
        words = hasher.words(data, offsets)
        found += [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    return found


def bags(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (words of the whole text) and bag: one number for each word of the vocabulary that
    the text holds, with the word's place in the upper 32 bits and its count in the lower ones."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, size = WordHasher(NOT_ALPHANUMERIC), len(vocabulary)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                words, rows = hasher.words(data, offsets), len(offsets) - 1
                n = np.diff(words.first)
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), size - 1)
                known = vocabulary[place] == words.hashes
                keys, counts = np.unique((np.repeat(np.arange(rows), n) * size + place)[known], return_counts=True)
                ends = np.searchsorted(keys, np.arange(rows + 1) * size).astype(np.int32)
                bag = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys % size << 32 | counts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.array(n, pa.int64()), bag], ["doc_id", "n", "bag"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n long, bag array<long>")


def best_classes(classes: DataFrame, queries: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """query (its position), score, first and hash of at least the k best classes of each query.

    queries: the places of each query's words. Each task keeps k classes for a query."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.zeros(len(weights), bool)
        best = [np.zeros((3, 0), np.int64) for _ in queries]
        for batch in batches:
            first, hashes, m, bag = batch.columns
            entries, ends = bag.flatten().to_numpy(), bag.value_lengths().to_numpy().cumsum()
            place, tf = entries >> 32, entries & 0xFFFFFFFF
            part = weights[place] * (10**9 * tf // (1000 * tf + 8 * np.repeat(m.to_numpy(), bag.value_lengths().to_numpy())))
            names = np.array([first.to_numpy(), hashes.to_numpy()])
            for query, words in enumerate(queries):
                asked[words] = True
                scores = np.add.reduceat(np.where(asked[place], part, 0), np.concatenate(([0], ends[:-1])))
                asked[words] = False
                least = max(1, np.partition(scores, -k)[-k] if len(scores) > k else 1)
                found = np.flatnonzero(scores >= least)
                rows = np.concatenate([best[query], [scores[found], *names[:, found]]], axis=1)
                best[query] = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[:k]]
        for query, rows in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.shape[1], query, np.int32)), *map(pa.array, rows)], ["query", "score", "first", "hash"])

    return classes.select("first", "hash", "m", "bag").mapInArrow(score, "query int, score long, first long, hash long")


def ranked(partition: list[str], order: list, k: int, rows: DataFrame) -> DataFrame:
    """The first k rows of each partition. Each task drops what can't be among them before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*partition).orderBy(*order))).where(F.col("rank") <= k)


def search_block(documents: DataFrame, items: pa.Table, k: int) -> DataFrame:
    queries = query_words(items.column("text").combine_chunks())
    vocabulary = np.unique(np.concatenate([*queries, np.array([0], np.uint64)]))
    queries = [np.searchsorted(vocabulary, words) for words in queries]

    rows = settled(bags(documents, vocabulary), "bags")
    total = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"10 + (90 * n * {total[0]}L) div {max(total[1], 1)}L")
    rows = rows.where(F.size("bag") > 0).withColumn("m", m).withColumn("hash", F.xxhash64("m", "bag"))
    classes = settled(rows.groupBy("hash", "m", "bag").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")), "classes")

    holders = classes.select(F.explode("bag").alias("entry"), "documents")
    holders = holders.groupBy(F.shiftright("entry", 32).alias("word")).agg(F.sum("documents").alias("df"))
    weights = np.zeros(len(vocabulary), np.int64)
    for row in holders.collect():  # at most one row for each word of this block of queries
        weights[row.word] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * row.df + 1)))

    order = [F.desc("score"), "first", "hash"]
    best = settled(ranked(["query"], order, k, best_classes(classes.where("first IS NOT NULL"), queries, weights, k)).drop("rank"), "best-classes")
    chosen = settled(classes.drop("documents").join(best.select("first", "hash").distinct(), ["first", "hash"], "left_semi"), "chosen")
    members = rows.where("doc_id IS NOT NULL").join(chosen, ["hash", "m", "bag"]).select("first", "hash", "doc_id")
    members = ranked(["first", "hash"], ["doc_id"], k, members).drop("rank")
    found = ranked(["query"], [F.desc("score"), "doc_id"], k, best.join(members, ["first", "hash"]))

    ids = items.column("item_id").combine_chunks()
    item_type = documents.sparkSession.createDataFrame(items.select(["item_id"]).slice(0, 0)).schema["item_id"].dataType.simpleString()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([ids.take(batch.column(0)), *batch.columns[1:]], ["item_id", "rank", "doc_id", "score"])

    named = found.select("query", "rank", "doc_id", "score").mapInArrow(name, f"item_id {item_type}, rank int, doc_id long, score long")
    return settled(named, "ranked")


def search(documents: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score: the k documents with the highest scores above 0 for each item.

    documents: doc_id, text. items: item_id, text. Equal scores rank by ascending doc_id. Items that
    are equal in both columns are one item. Null texts and texts without words have no score.
    Documents without a doc_id count for df, N and L but are never returned; repeated rows are
    documents of their own.
    """
    items = items.select("item_id", "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, [search_block(documents, items.where(block == i).toArrow(), k) for i in range(blocks)])


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
