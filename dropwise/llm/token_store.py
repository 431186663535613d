"""Store a tokenised corpus as binary shards and read it back.

A shard holds the token ids of consecutive documents as one array of little-endian integers (16
bits wide where the vocabulary allows it, else 32), and the documents' boundaries in Elias-Fano
code: the low bits of each offset packed, the high bits in unary. That takes about two bits and
the logarithm of the mean document length for each document, and any offset can be read by a
select over the unary bits. Shards are rows of a Parquet table with binary columns, so Spark
writes them to any store, and a lost task is simply written again.

Columns of a shard: part and seq (its place in the order), doc_ids, ids (binary), width (bytes
an id), tokens (their number), and bounds (binary, Elias-Fano).
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_folder
from .memory import kept_in_worker, release_memory, small_batches

SHARD_TOKENS = 1 << 21
#: Encoded words that a worker process keeps, at about 200 bytes each.
MEMO_WORDS = 600_000
#: Documents whose boundaries are looked up at once.
DOCUMENTS_READ = 4_096


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space, with random access."""

    #: Place of the r-th one in each byte.
    ONES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable")

    def __init__(self, data: bytes):
        self.size, self.low_bits = struct.unpack_from("<QB", data)
        low = -(-self.size * self.low_bits // 8)
        self.low = np.frombuffer(data[9:9 + low] + bytes(8), np.uint8)
        self.high = np.frombuffer(data[9 + low:] + bytes((low + 9 - len(data)) % 8), np.uint8).reshape(-1, 8)
        #: The number of ones before each eight bytes of high bits.
        self.before = np.cumsum(np.bitwise_count(self.high).sum(axis=1, dtype=np.int64))
        self.before = np.append(0, self.before[:-1])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        high = np.zeros((top >> bits) + n + 1, np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        return struct.pack("<QB", n, bits) + np.packbits(low.ravel(), bitorder="little").tobytes() + np.packbits(high, bitorder="little").tobytes()

    def select(self, wanted: np.ndarray) -> np.ndarray:
        """The values at the wanted places: find each place's one in the high bits, then add the low bits."""
        if len(wanted) and not 0 <= wanted.min() <= wanted.max() < self.size:
            raise IndexError(f"places {wanted.min()} to {wanted.max()} of {self.size}")
        word = np.searchsorted(self.before, wanted, "right") - 1
        some, rank = self.high[word], wanted - self.before[word]
        ones = np.cumsum(np.bitwise_count(some), axis=1, dtype=np.int64)
        byte, row = np.count_nonzero(ones <= rank[:, None], axis=1), np.arange(len(wanted))
        rank -= np.where(byte > 0, ones[row, byte - 1], 0)
        high = word * 64 + byte * 8 + self.ONES[some[row, byte], rank] - wanted
        first = wanted * self.low_bits
        low = self.low[(first // 8)[:, None] + np.arange(8)].view("<u8")[:, 0] >> (first % 8).astype(np.uint64)
        return (high << self.low_bits) + (low & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)


class Encoder:
    """Encodes whole texts with the tokenizers library; words that come again are looked up.

    A byte-level tokenizer never joins what stands before a space with what follows, unless white
    space stands before that space. So a text is cut there, and each different piece is encoded
    once. Texts with white space before a space are encoded in one piece, as are all texts if the
    tokenizer is of another kind.
    """

    UNSAFE = re.compile(r"\s ")

    def __init__(self, tokenizer: str):
        import tokenizers
        self.tokenizer, plan = tokenizers.Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        step = plan.get("pre_tokenizer") or {}
        self.cuts = (plan.get("normalizer") is None and step.get("type") == "ByteLevel" and step.get("use_regex", True)
                     and not step.get("add_prefix_space") and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in plan["added_tokens"]))
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.width = 2 if size <= 1 << 16 else 4
        #: Whether a token starts with a space, which byte-level vocabularies write as Ġ.
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)]) if self.cuts else None
        self.known: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in found]

    def learn(self, words: list[str]) -> None:
        """Keep the ids of a space and each word. The words are encoded as one text and cut where a token
        starts with a space; those that are empty or end in white space would change the next one."""
        apart = {w for w in words if not w or w[-1].isspace()}
        joined = [w for w in words if w not in apart] if apart else words
        self.known.update(zip(apart, self.whole([" " + w for w in apart])))
        data = self.whole([" " + " ".join(joined)])[0] if joined else b""
        cuts = (np.flatnonzero(self.spaced[np.frombuffer(data, f"<u{self.width}")]) * self.width).tolist()
        self.known.update(zip(joined, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)])), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as little-endian integers of `width` bytes."""
        if len(self.known) > MEMO_WORDS:
            self.known.clear()
        pieces = [text.split(" ") if self.cuts and not self.UNSAFE.search(text) else [text] for text in texts]
        heads = self.whole([p.pop(0) for p in pieces])
        fresh = [w for w in set().union(*pieces) if w not in self.known]
        if fresh:
            self.learn(fresh)
        return [head + b"".join(map(self.known.__getitem__, p)) for head, p in zip(heads, pieces)]


def write(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text, end it with `end_id`, and write shards in ascending doc_id order.

    tokenizer: the contents of the tokenizer's JSON file. Null texts are empty, so they hold the
    end id alone. Repeated rows are stored as often as they come; rows without an id come first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, seq, docs, held, tokens = kept_in_worker(("encoder", tokenizer), lambda: Encoder(tokenizer)), TaskContext.get().partitionId(), 0, [], [], 0
        end = np.array([end_id], f"<u{encoder.width}").tobytes()

        def shard() -> pa.RecordBatch:
            bounds = np.cumsum([0, *map(len, held)]) // encoder.width
            row = {"part": part, "seq": seq, "doc_ids": docs, "ids": b"".join(held), "width": encoder.width,
                   "tokens": int(bounds[-1]), "bounds": EliasFano.encode(bounds)}
            return pa.RecordBatch.from_pylist([row], SHARD)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder([t or "" for t in some.column(1).to_pylist()])):
                    docs.append(doc_id)
                    held.append(ids + end)
                    tokens += len(held[-1]) // encoder.width
                    if tokens >= SHARD_TOKENS:
                        yield shard()
                        seq, docs, held, tokens = seq + 1, [], [], 0
        if docs:
            yield shard()
        docs = held = None
        release_memory()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(encode, "part int, seq int, doc_ids array<long>, ids binary, width int, tokens long, bounds binary")
    with small_batches(documents.sparkSession, 500):
        shards.write.parquet(path)


SHARD = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()),
                   ("width", pa.int32()), ("tokens", pa.int64()), ("bounds", pa.binary())])


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every stored document, read from the shards.

    start counts the ids of all documents before it; the checksum covers the document's ids as
    32-bit little-endian integers.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, seq, doc_ids, data, width, bounds = (c[row] for c in batch.columns)
                ids = np.frombuffer(data.as_buffer(), f"<u{width.as_py()}")
                places = EliasFano(bounds.as_py())
                for at in range(0, len(doc_ids), DOCUMENTS_READ):
                    some = doc_ids.values[at:at + DOCUMENTS_READ]
                    n = len(some)
                    edges = places.select(np.arange(at, at + n + 1))
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(part, n), pa.repeat(seq, n), some, pa.array(edges[:-1]), pa.array(np.diff(edges)), pa.array(sums, pa.int64())],
                        ["part", "seq", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("all"))
    parts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("earlier"))
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("tokens")
    offsets = shards.select("part", "seq", within.alias("before")).join(parts, "part")
    rows = shards.select("part", "seq", "doc_ids", "ids", "width", "bounds").mapInArrow(
        measure, "part int, seq int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, ["part", "seq"]).select(
        "doc_id", (F.col("earlier") + F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file's contents; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def store_documents(documents: DataFrame) -> DataFrame:
    """Write the documents' tokens to a new table in the shared work folder and index it."""
    path = fresh_folder(documents.sparkSession, "tokens")
    write(documents, path, read_tokenizer())
    return document_index(documents.sparkSession, path)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, length and checksum in the stored token ids."""
    return store_documents(spark.read.parquet(f"{tables}/documents.parquet"))
