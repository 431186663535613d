"""A positional inverted index over a corpus, and benchmark decontamination with it.

The index is cut into shards of some megabytes of whole documents. A shard maps each term to the
sorted positions of its occurrences, so a phrase is found inside one shard: take the positions of
its rarest term, shift them by the term's offset, and keep those that the next rarer terms also
have, until all terms agree. Documents are never shuffled. Shards are rows of a written table with
binary columns, so that one index serves many searches.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .memory import release_memory
from .tables import settled
from .words import NOT_ALPHANUMERIC, WordHasher, text_blocks

SHARD_BYTES = 1 << 22
#: Text indexed at once where no index is kept.
PASSING_BYTES = 1 << 20
WINDOW = 13
#: Documents are contaminated if benchmark windows cover at least one word in so many.
COVERED_ONE_IN = 20
QUERY_WORDS = 200_000


def inverted(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The content of one shard: each text's first word, the terms, where their positions start, and these."""
    words = hasher.words(data, offsets)
    order = np.argsort(words.hashes, kind="stable")
    ordered = words.hashes[order]
    heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)])
    return words.first.astype("<i8"), ordered[heads], np.append(heads, len(order)).astype("<i4"), order.astype("<i4")


def build(documents: DataFrame) -> DataFrame:
    """Index every row's whole text. Null texts have no words."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1), SHARD_BYTES):
                ids, blobs = batch.column(0).slice(at, len(offsets) - 1), inverted(hasher, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([b.tobytes()], pa.binary()) for b in blobs)],
                    ["doc_ids", "first", "terms", "heads", "positions"])

    return documents.select("doc_id", "text").mapInArrow(
        shards, "doc_ids array<long>, first binary, terms binary, heads binary, positions binary")


class Shard:
    """One shard of the index, as read in a task."""

    def __init__(self, first: bytes, terms: bytes, heads: bytes, positions: bytes):
        self.first, self.terms = np.frombuffer(first, "<i8"), np.frombuffer(terms, np.uint64)
        self.heads, self.positions = np.frombuffer(heads, "<i4"), np.frombuffer(positions, "<i4")

    def places(self, terms: np.ndarray) -> np.ndarray:
        """The row of each term, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == terms, at, -1) if len(self.terms) else np.full(terms.shape, -1)

    def postings(self, place: int) -> np.ndarray:
        return self.positions[self.heads[place]:self.heads[place + 1]]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def phrase(self, places: np.ndarray) -> np.ndarray:
        """First positions of the phrase whose terms have these rows."""
        starts = None
        for k in np.argsort(self.heads[places + 1] - self.heads[places], kind="stable"):
            found = self.postings(places[k]) - k
            starts = found if starts is None else starts[contains(found, starts)]
            if not len(starts):
                return starts
        return starts[(starts >= 0) & (self.document(starts) == self.document(starts + len(places) - 1))]

    def near(self, places: np.ndarray, within: int) -> np.ndarray:
        """Positions of the rarest term that have every other term at most `within` words away in
        the same document, in any order."""
        order = np.argsort(self.heads[places + 1] - self.heads[places], kind="stable")
        found = self.postings(places[order[0]])
        for k in order[1:]:
            other = self.postings(places[k])
            document = self.document(found)
            low = np.maximum(found - within, self.first[document])
            high = np.minimum(found + within, self.first[document + 1] - 1)
            found = found[np.searchsorted(other, high, "right") > np.searchsorted(other, low)]
        return found


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def query_blocks(items: DataFrame) -> list:
    """The items' terms in broadcast blocks of about QUERY_WORDS words, each collected on its own."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, hasher, shared = 1 + size // (4 * QUERY_WORDS), WordHasher(NOT_ALPHANUMERIC), []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        names = part.column("item_id").to_pylist()
        found = []
        for at, data, offsets in text_blocks(part.column("text")):
            words = hasher.words(data, offsets)
            found += [(None if names[at + i] is None else str(names[at + i]), words.hashes[a:b])
                      for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])) if b > a]
        shared.append(items.sparkSession.sparkContext.broadcast(found))
    return shared


def find(index: DataFrame, items: DataFrame, within: int | None = None) -> DataFrame:
    """doc_id, item_id and position (counted in words) of every occurrence of each item's whole
    text, or with `within`, of all its terms at most so many words from the rarest one."""
    blocks = query_blocks(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shard in read(batches):
            for block in blocks:
                for item, terms in block.value:
                    places = shard.places(terms)
                    if (places >= 0).all():
                        found = shard.phrase(places) if within is None else shard.near(np.unique(places), within)
                        document = shard.document(found)
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(document)), pa.repeat(pa.scalar(item, pa.string()), len(found)), pa.array(found - shard.first[document], pa.int64())],
                            ["doc_id", "item_id", "position"])

    return index.mapInArrow(search, "doc_id long, item_id string, position long")


def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Shard]]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, *blobs = (c[row] for c in batch.columns)
            yield ids.values, Shard(*(b.as_py() for b in blobs))


def covered(shard: Shard, blocks: list) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
    """For each document of a shard its words, those inside any occurrence of a window, and its items."""
    cover, items = np.zeros(int(shard.first[-1]) + 1, np.int64), defaultdict(set)
    for block in blocks:
        for item, terms in block.value:
            size = min(WINDOW, len(terms))
            places = shard.places(terms)
            missing = np.concatenate(([0], np.cumsum(places < 0)))
            for at in np.flatnonzero(missing[size:] == missing[:-size]):
                starts = shard.phrase(places[at:at + size])
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + size, -1)
                if item is not None:
                    for document in np.unique(shard.document(starts)).tolist():
                        items[document].add(item)
    hit = np.concatenate(([0], np.cumsum(np.cumsum(cover)[:-1] > 0)))[shard.first]
    return np.diff(shard.first), np.diff(hit), items


def is_contaminated(words: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return (hits > 0) & (COVERED_ONE_IN * hits >= words)


def contamination(index: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How far benchmark texts cover each indexed document.

    A window is 13 neighbouring words of an item, or all words of a shorter one. Returns for each
    row doc_id, n_words, n_hit (words inside any occurrence of a window), n_items (items with an
    occurring window), items_sha256 (of their ids as sorted text, joined by commas) and
    contaminated (a hit, and at least one word in 20 hit). Items without words or with null text
    match nothing; an item without an id hits words but isn't counted.
    """
    blocks = query_blocks(benchmark)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shard in read(batches):
            count, hits, items = covered(shard, blocks)
            names = [",".join(sorted(items.get(i, ()))) for i in range(len(ids))]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(count), pa.array(hits), pa.array([len(items.get(i, ())) for i in range(len(ids))], pa.int64()),
                 pa.array([hashlib.sha256(n.encode()).hexdigest() for n in names], pa.string()), pa.array(is_contaminated(count, hits))],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return index.mapInArrow(judge, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose text isn't contaminated, whatever their doc_id.

    Each shard is indexed, searched and dropped again, so no row is looked up by its id.
    """
    blocks = query_blocks(benchmark)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column("text"), PASSING_BYTES):
                words, hits, _ = covered(Shard(*inverted(hasher, data, offsets)), blocks)
                yield batch.slice(at, len(words)).filter(pa.array(~is_contaminated(words, hits)))
        release_memory()

    return documents.mapInArrow(keep, documents.schema)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Coverage of every document by the benchmark."""
    index = settled(build(spark.read.parquet(f"{tables}/documents.parquet")), "phrase-index")
    return contamination(index, spark.read.parquet(f"{tables}/benchmark.parquet"))
