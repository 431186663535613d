"""I-Match fingerprints: hashes of the terms within a band of document frequency.

Terms that nearly all or hardly any documents hold say little about a document's likeness to
others, so a lexicon keeps the terms within a band of inverse document frequency. A document's
distinct lexicon terms are sorted and hashed, once for each of many random subsets of the lexicon:
an edit changes only the subsets that hold a changed term. Two fingerprints are as alike as the
share of their subsets that agree.

The band's lower end is a share of all documents, so the lexicon has at most the mean number of
distinct terms in a document, divided by that share, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import settled
from .words import NOT_ALPHANUMERIC, WordHasher, mix, text_blocks

#: Least and greatest inverse document frequency, as natural logarithms of documents over df.
BAND = (math.log(4), math.log(2000))
#: Parts of the lexicon, and hexadecimal digits of a fingerprint for each of them.
SUBSETS, DIGITS = 128, 2


def distinct_terms(hasher: WordHasher, texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct terms as sorted hashes."""
    for _, data, offsets in text_blocks(texts):
        words = hasher.words(data, offsets)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            own = np.sort(words.hashes[a:b])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if b > a else own


def lexicon(documents: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms within the band, counted over every document with text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            terms, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct_terms(hasher, batch.column(0))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    total = documents.where(F.col("text").isNotNull()).count()
    counts = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = counts.where(F.col("n").between(total * math.exp(-band[1]), total * math.exp(-band[0]))).select("term")
    return np.sort(kept.toPandas().term.to_numpy(np.int64).view(np.uint64))


class Fingerprinter:
    """Makes fingerprints: two hexadecimal digits for each subset, or dots where it has no term.

    The subsets split the whole lexicon, so a change of any of its terms changes one of them (but for
    one change in 256), and each holds a term or two of a usual text.
    """

    def __init__(self, terms: np.ndarray):
        self.hasher, self.terms = WordHasher(NOT_ALPHANUMERIC), terms

    def __call__(self, texts: list[str]) -> list[str]:
        return [self.of(found) for found in distinct_terms(self.hasher, pa.array(texts, pa.large_string()))]

    def of(self, found: np.ndarray) -> str:
        """From a text's distinct terms. If the subsets hold none of them, all its terms count."""
        if len(self.terms):
            own = found[self.terms[np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)] == found]
            found = own if len(own) else found
        sums, size = np.zeros(SUBSETS, np.uint64), np.zeros(SUBSETS, np.int64)
        subset = (mix(found) >> np.uint64(32)).astype(np.int64) % SUBSETS
        np.add.at(sums, subset, mix(found ^ np.uint64(0x5bd1e995)))  # a sum doesn't depend on the order of terms
        np.add.at(size, subset, 1)
        return "".join(f"{int(s) >> 64 - 4 * DIGITS:0{DIGITS}x}" if n else "." * DIGITS for s, n in zip(mix(sums), size))


def likeness(a: str, b: str) -> float:
    """The share of subsets that agree, of those in which either text has terms."""
    if a == b:
        return 1.0
    pairs = [(a[i:i + DIGITS], b[i:i + DIGITS]) for i in range(0, len(a), DIGITS)]
    used = [x == y for x, y in pairs if x[0] != "." or y[0] != "."]
    return sum(used) / len(used)


def half_replaced(text: str, following: str) -> str:
    """The text, its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


OUTPUT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_rows(texts: list[tuple[int | None, str]], printer: Fingerprinter) -> list[tuple]:
    """Rows of OUTPUT for all but the last text, each compared with the text after it."""
    edited = [half_replaced(a[1], b[1]) for a, b in zip(texts, texts[1:])]
    prints, after = printer([t for _, t in texts]), printer(edited)
    return [(doc_id, len(text), hashlib.sha256(e.encode()).hexdigest(), mine, new, likeness(mine, new), likeness(mine, following))
            for (doc_id, text), e, mine, new, following in zip(texts, edited, prints, after, prints[1:])]


def edit_resistance(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Fingerprints of every text, of an edited form of it, and how alike they are.

    In the edited form, the last half of the characters is replaced by as many from the start of
    the next document in descending doc_id order (after the last comes the first). near_edited
    compares the two forms, near_next the text with the next document. Null texts are empty.
    Repeated ids follow each other in any order; rows without an id come last.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printer, part, waiting, first = Fingerprinter(terms), TaskContext.get().partitionId(), [], None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = waiting + [(i, t or "") for i, t in zip(some.column(0).to_pylist(), some.column(1).to_pylist())]
                first, waiting = first or texts[0], texts[-1:]
                yield as_batch([(*row, part, None, None) for row in compare_rows(texts, printer)])
        if waiting:  # the last text meets the next partition's first one afterwards
            yield as_batch([(waiting[0][0], *[None] * 6, part, first[1], waiting[0][1])])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printer = Fingerprinter(terms)
        for batch in batches:
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                yield as_batch(compare_rows([(doc_id, text), (None, following)], printer), 7)

    ordered = documents.select("doc_id", "text").repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"))
    found = settled(ordered.mapInArrow(neighbours, f"{OUTPUT}, part int, first_text string, last_text string"), "fingerprints", "zstd")
    edges = found.where(F.col("last_text").isNotNull())
    parts = [r.part for r in edges.select("part").orderBy("part").collect()]  # one for each partition
    following = F.create_map(*(F.lit(x) for pair in zip(parts, parts[1:] + parts[:1]) for x in pair)) if parts else F.create_map(F.lit(0), F.lit(0))
    heads = edges.select(F.col("part").alias("next"), F.col("first_text").alias("following"))
    tails = edges.select("doc_id", F.col("last_text").alias("text"), following[F.col("part")].alias("next"))
    rest = tails.join(heads, "next").select("doc_id", "text", "following").mapInArrow(across, OUTPUT)
    return found.where(F.col("last_text").isNull()).drop("part", "first_text", "last_text").unionByName(rest)


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                    ("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])


def as_batch(rows: list[tuple], width: int = 10) -> pa.RecordBatch:
    fields = [SCHEMA.field(i) for i in range(width)]
    columns = zip(*rows) if rows else [[]] * width
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and how they withstand edits."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return edit_resistance(documents, lexicon(documents))
