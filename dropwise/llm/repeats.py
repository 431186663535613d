"""Remove every byte that a repeated string of 200 bytes covers, anywhere in a corpus.

A string is repeated if it starts at two places, in one text or in two. To find all of them without
sorting the whole corpus in one place:

1. Each 200-byte string has an anchor: the 50 bytes in it with the least hash. Equal strings have
   equal anchors at the same offset, and neighbouring strings mostly share one. The strings that
   share an anchor are a block.
2. Only anchors that come twice matter. A block that comes twice as a whole is repeated throughout.
3. The different blocks of one anchor meet in a shard, whose suffix array (by induced sorting) and
   permuted common prefixes show which of their strings come twice. Anchors with so many
   different blocks that a shard couldn't hold them have their strings counted by Spark instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .suffix_array import permuted_common_prefixes, suffix_array
from .tables import settled
from .words import WordHasher, mix, text_blocks

LENGTH, ANCHOR = 200, 50
#: Two hashes, of 96 bits in all, by which a text is known.
TEXT = ["text_key", "text_check"]
SHARD_BYTES = 1 << 18
#: An anchor with more different blocks is handled by counting.
SHARD_BLOCKS = 1_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbours."""
    rows = -(-len(values) // width) + 1
    padded = np.full(rows * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def byte_hasher() -> WordHasher:
    """Hashes spans of bytes as they are, capitals too."""
    hasher = WordHasher(b"")
    hasher.code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return hasher


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that stay small as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            columns = [pa.concat_arrays([c.slice(at, rows)]) for c in batch.columns]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def blocks(texts: DataFrame) -> DataFrame:
    """anchor, block (a hash of its bytes), place, text_key, text_check, first (byte) and starts (number
    of strings) of all blocks. texts: text_key, text_check and text. Copies of a text have equal places."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = byte_hasher()
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(2)):
                if len(data) < LENGTH:
                    continue
                sums, n = hasher.sums(data), len(data)
                index = np.arange(n - ANCHOR + 1)
                grams = mix(hasher.span(sums, index, index + ANCHOR))
                least = sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | index.astype(np.uint64), LENGTH - ANCHOR + 1)
                anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
                text = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
                valid = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
                border = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1]))
                first = np.flatnonzero(border)
                last = np.append(first[1:], len(anchor))
                first, last = first[valid[first]], last[valid[first]]
                keys, checks = (batch.column(i).to_numpy(zero_copy_only=False)[at + text[first]] for i in (0, 1))
                inside = first - offsets[text[first]]
                block = mix(hasher.span(sums, first, last - 1 + LENGTH) + (last - first).astype(np.uint64))
                place = mix(keys.view(np.uint64) ^ mix(inside.astype(np.uint64) ^ mix(checks.astype(np.uint64))))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x.view(np.int64)) for x in (grams[anchor[first]], block, place)), pa.array(keys), pa.array(checks), pa.array(inside), pa.array(last - first)],
                    ["anchor", "block", "place", "text_key", "text_check", "first", "starts"])

    return texts.mapInArrow(cut, "anchor long, block long, place long, text_key long, text_check int, first long, starts long")


def block_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """anchor, block and bytes of the wanted blocks.

    The join sorts texts by their keys, so copies follow each other and only the first is cut up."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in small(batches):
            rows = []
            for *key, text, items in zip(*(c.to_pylist() for c in batch.columns)):
                if key == last:
                    continue
                last, data = key, text.encode()
                rows += [(i["anchor"], i["block"], data[i["first"]:i["first"] + i["starts"] - 1 + LENGTH]) for i in items]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["anchor", "block", "bytes"])

    listed = wanted.groupBy(*TEXT).agg(F.collect_set(F.struct("anchor", "block", "first", "starts")).alias("items"))
    return texts.join(listed, TEXT).select(*TEXT, "text", "items").mapInArrow(extract, "anchor long, block long, bytes binary").dropDuplicates(["anchor", "block"])


def repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, whether each of its 200-byte strings starts anywhere else in the pieces."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum([len(p) + 1 for p in pieces])
    text[ends - 1] = 0
    order = suffix_array(text, LENGTH)
    common = permuted_common_prefixes(text, order, LENGTH, 20)
    inside = np.zeros(len(text), bool)
    for end, piece in zip(ends.tolist(), pieces):
        inside[end - 1 - len(piece):end - LENGTH] = True
    order = order[inside[order]]  # strings across two pieces hold a separator, so they stand apart
    again = common[order] >= LENGTH
    repeated = np.zeros(len(text), bool)
    repeated[order[again]] = True
    repeated[order[:-1][again[1:]]] = True
    return [repeated[end - 1 - len(p):end - LENGTH] for end, p in zip(ends.tolist(), pieces)]


def sorted_shards(parts: DataFrame) -> DataFrame:
    """anchor, block, start and stop (within the block) of runs of repeated strings among different
    blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def found() -> pa.RecordBatch:
            edges = [np.flatnonzero(np.diff(np.concatenate(([0], r, [0])))) for r in repeated_starts([h[2] for h in held])]
            count, edges = [len(e) // 2 for e in edges], np.concatenate(edges).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(np.array([h[i] for h in held], np.int64), count)) for i in (0, 1)), pa.array(edges[::2]), pa.array(edges[1::2] - 1)],
                ["anchor", "block", "start", "stop"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield found()

    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "anchor long, block long, start long, stop long")


def counted(parts: DataFrame) -> DataFrame:
    """The same as sorted_shards, by counting every string."""
    strings = parts.select("anchor", "block", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("bytes") - LENGTH + 1), lambda i: F.xxhash64(F.substring("bytes", i, F.lit(LENGTH))))).alias("start", "string"))
    often = strings.groupBy("anchor", "string").count().where(F.col("count") > 1)
    return strings.join(often, ["anchor", "string"]).select(
        "anchor", "block", F.col("start").cast("long").alias("start"), F.col("start").cast("long").alias("stop"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """text_key, text_check, first and last: runs of starts of repeated strings. texts: text_key,
    text_check and text."""
    found = settled(blocks(texts), "blocks")
    kinds = found.groupBy("anchor", "block").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("low").alias("a"), F.max("high").alias("b")).where("a != b")
    kinds = settled(kinds.join(anchors.select("anchor", "kinds"), "anchor"), "kinds")
    shared = settled(found.join(kinds, ["anchor", "block"]), "shared")
    whole = shared.where("low != high").select(*TEXT, "first", (F.col("first") + F.col("starts") - 1).alias("last"))

    wanted = shared.where((F.col("kinds") > 1) & (F.col("place") == F.col("low")))
    parts = settled(block_texts(texts, wanted).join(kinds.select("anchor", "block", "kinds"), ["anchor", "block"]), "parts")
    few, many = F.col("kinds") <= SHARD_BLOCKS, F.col("kinds") > SHARD_BLOCKS
    single = sorted_shards(parts.where(few).select("anchor", "block", "bytes")).union(counted(parts.where(many)))
    single = shared.where("low = high").join(single, ["anchor", "block"])
    return whole.union(single.select(*TEXT, F.col("first") + F.col("start"), F.col("first") + F.col("stop")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What remains of each row's text when repeated strings are gone: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept_sha256 of the bytes that stay.

    Texts are UTF-8 bytes; strings are judged on the texts as given, and never cross them. Null and
    empty texts, and texts under 200 bytes, stay whole. Repeated rows repeat each other.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({
        "text_key": F.xxhash64("text"), "text_check": F.hash("text")})
    copies = rows.groupBy(*TEXT).agg(F.count("*").alias("copies"))
    ranges = repeated_ranges(rows.select(*TEXT, "text"))
    ranges = ranges.groupBy(*TEXT).agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            result, ranges = [], batch.column(3)
            edges = ranges.offsets.to_pylist()
            first, last = (ranges.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for text, copies, a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), edges, edges[1:]):
                data = np.frombuffer(text.encode(), np.uint8)
                if copies > 1 and len(data) >= LENGTH:  # its copies repeat it throughout
                    result.append((len(data), len(data), 1, hashlib.sha256().hexdigest()))
                    continue
                cover = np.zeros(len(data) + 1, np.int64)
                np.add.at(cover, first[a:b], 1)
                np.add.at(cover, last[a:b] + LENGTH, -1)
                gone = np.cumsum(cover)[:-1] > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                result.append((len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            columns = zip(*result) if result else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = rows.join(copies.join(ranges, TEXT, "left"), TEXT).select("doc_id", "text", "copies", "ranges")
    return joined.mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without repeated strings."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
