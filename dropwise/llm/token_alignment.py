"""Align the tokens of two tokenizers over a corpus, and count which tokens stand for each other.

Both tokenizers cut the same bytes. Two tokens are linked where they share a byte; where tokens of
both end together, the text is cut into groups that translate into each other.

The merge of the two token sequences advances in lockstep: one vector holds the place of every text
of a batch in both sequences. Each step emits all current links, moves the sequence whose token ends
first (both at a cut), and drops the texts that are finished. A long text is several entries of the
vector, each with its own run of tokens, so the number of steps doesn't grow with the longest text.

How many documents link a pair of ids is counted over the whole corpus. The most frequent pairs, a
bounded number, are looked up in every task; the others are joined.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import settled
from .token_store import Encoder, read_tokenizer

#: Bytes of text aligned at once, and tokens of A that one entry of the state vector passes.
SLICE, LANE = 1 << 20, 256
#: Pairs whose counts are sent to every task, at 17 bytes each.
FREQUENT = 400_000
#: Different words whose ids a task keeps, at about 200 bytes each.
KEPT_WORDS = 300_000


def byte_level_symbols() -> dict[str, int]:
    """The byte behind each symbol of a byte-level vocabulary: printable bytes stand for themselves,
    the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevel:
    """Tokenizer A: a byte-level tokenizer of the tokenizers library. Special tokens are plain text."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        plan = json.loads(tokenizer) | {"added_tokens": [], "post_processor": None}
        self.encoder = Encoder(json.dumps(plan))
        self.encoder.known = {}
        symbols = byte_level_symbols()
        size = self.encoder.tokenizer.get_vocab_size()
        self.bytes = [bytes(map(symbols.__getitem__, self.encoder.tokenizer.id_to_token(i) or "")) for i in range(size)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.encoder.known) > KEPT_WORDS:
            self.encoder.known.clear()
        return [np.frombuffer(ids, f"<u{self.encoder.width}").astype(np.int64) for ids in self.encoder([" " + t for t in texts])]


class Pieces:
    """Tokenizer B: a sentencepiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def merge(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of two cuttings of the same bytes.

    a_ends, b_ends: where the tokens end. lanes: the first A token of each run; each run ends where the
    next one starts. Returns the A and the B token of each link, and which links end a group.
    """
    i, stop = lanes, np.append(lanes[1:], len(a_ends))
    starts = np.where(i > 0, a_ends[i - 1], 0)
    j = np.searchsorted(b_ends, starts, "right")
    a_links, b_links, cuts = [], [], []
    while len(i):
        a_end, b_end = a_ends[i], b_ends[j]
        a_links.append(i)
        b_links.append(j)
        cuts.append(a_end == b_end)
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(a_links, np.int64), join(b_links, np.int64), join(cuts, bool)


def written_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text (`a1,a2|b1;a3|b2,b3`), and where each text's groups end in it.

    a_cuts, b_cuts: tokens before the end of each group; last: the number of the last group of each text.
    """
    ids = np.empty(len(a) + len(b), np.int64)
    mark = np.full(len(ids), ord(","), np.uint8)
    a_size, b_size = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    ids[np.arange(len(a)) + np.repeat(b_cuts - b_size, a_size)] = a
    ids[np.arange(len(b)) + np.repeat(a_cuts, b_size)] = b
    ends = a_cuts + b_cuts - 1
    mark[ends - b_size], mark[ends] = ord("|"), ord(";")
    mark[ends[last]] = 0
    width = len(str(ids.max(initial=0)))
    powers = 10 ** np.arange(width - 1, -1, -1)
    text = np.empty((len(ids), width + 1), np.uint8)
    text[:, :width] = np.where((ids[:, None] >= powers) | (powers == 1), ids[:, None] // powers % 10 + ord("0"), 0)
    text[:, width] = mark
    return text[text > 0].tobytes(), np.count_nonzero(text, axis=1).cumsum()[ends[last]]


def align(texts: list[str | None], first: ByteLevel, second: Pieces) -> dict[str, pa.Array]:
    """n_a, n_b, n_groups, n_links, groups (as text), pairs (the different links, as A id * size of B +
    B id) and times (how often each comes) of each text."""
    texts = [t or "" for t in texts]
    a, b = first(texts), second(texts)
    for row, text in enumerate(texts):
        data = b" " + text.encode()
        if not text or b"".join(map(first.bytes.__getitem__, a[row].tolist())) != data or b"".join(map(second.bytes.__getitem__, b[row].tolist())) != data:
            a[row] = b[row] = np.zeros(0, np.int64)
    n_a, n_b = np.array([*map(len, a)], np.int64), np.array([*map(len, b)], np.int64)
    a, b = np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)])
    a_ends = np.array([*map(len, first.bytes)], np.int64)[a].cumsum()
    b_ends = np.array([*map(len, second.bytes)], np.int64)[b].cumsum()
    a_starts = n_a.cumsum() - n_a
    lanes = np.concatenate([np.zeros(0, np.int64), *(np.arange(s, s + n, LANE) for s, n in zip(a_starts.tolist(), n_a.tolist()))])
    a_links, b_links, cuts = merge(a_ends, b_ends, lanes)

    rows, owner = np.arange(len(texts)), np.repeat(np.arange(len(texts)), n_a)
    links = owner[a_links]
    size = len(first.bytes) * len(second.bytes)
    keys, times = np.unique(links * size + a[a_links] * len(second.bytes) + b[b_links], return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * size).astype(np.int32)
    a_cuts, b_cuts = np.sort(a_links[cuts]) + 1, np.sort(b_links[cuts]) + 1
    n_groups = np.bincount(owner[a_cuts - 1], minlength=len(texts)) if len(a_cuts) else np.zeros(len(texts), np.int64)
    written, ends = written_groups(a, b, a_cuts, b_cuts, n_groups.cumsum()[n_groups > 0] - 1)
    offsets = np.zeros(len(texts) + 1, np.int64)
    offsets[1:][n_groups > 0] = ends
    groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.maximum.accumulate(offsets)), pa.py_buffer(written))
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(np.bincount(links, minlength=len(rows))),
            "groups": groups.cast(pa.string()), "pairs": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys % size)),
            "times": pa.ListArray.from_arrays(pa.array(bounds), pa.array(times, pa.int32()))}


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about `SLICE` bytes of text; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        yield batch.slice(at, end - at)
        at = end


COLUMNS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def aligned(documents: DataFrame, tokenizer: str, pieces: bytes) -> DataFrame:
    """row (a number of its own), doc_id and what `align` finds in each whole text.

    tokenizer: the contents of the JSON file of tokenizer A; pieces: the model file of tokenizer B.
    Null and empty texts have no tokens, nor have texts whose bytes one of the tokenizers changes.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, row = ByteLevel(tokenizer), Pieces(pieces), TaskContext.get().partitionId() << 40
        for batch in batches:
            for some in slices(batch):
                found = align(some.column(1).to_pylist(), first, second)
                names = pa.array(np.arange(row, row + some.num_rows))
                yield pa.RecordBatch.from_pydict({"row": names, "doc_id": some.column(0)} | found)
                row += some.num_rows

    return documents.select("doc_id", "text").mapInArrow(work, COLUMNS)


def pair_counts(rows: DataFrame, second_size: int) -> DataFrame:
    """pair, documents (how many link it) and best: whether no other pair of its A id has more."""
    counts = settled(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pairs")
    own = F.expr(f"pair div {second_size}").alias("a")
    most = counts.groupBy(own).agg(F.max("documents").alias("most"))  # one row for each token of A
    return settled(counts.withColumn("a", own).join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pairs")


def frequent_pairs(counts: DataFrame, limit: int) -> tuple[int, pa.Table]:
    """The least number of documents that at most `limit` pairs reach, and these pairs in order."""
    level = F.floor(F.log2("documents") * 16)
    least, held = 1 << 62, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("pairs"), F.min("documents").alias("least")).orderBy(F.desc("level")).collect():
        held += row.pairs
        if held > limit:
            break
        least = row.least
    return least, counts.where(F.col("documents") >= least).toArrow().sort_by("pair")


def scored(rows: DataFrame, counts: DataFrame, limit: int = FREQUENT) -> DataFrame:
    """row, n_best (links whose pair is a best one) and count_sum (documents of the pair over all links)."""
    least, frequent = frequent_pairs(counts, limit)
    known, documents, best = (frequent.column(c).to_numpy() for c in ("pair", "documents", "best"))
    known, documents, best = np.append(known, 1 << 62), np.append(documents, 0), np.append(best, False)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            ends = np.concatenate(([0], batch.column(1).value_lengths().to_numpy().cumsum()))
            place = np.searchsorted(known, pairs)
            found = known[place] == pairs
            sums = [np.concatenate(([0], np.where(found, part[place] * times, 0).cumsum()))[ends] for part in (best, documents)]
            rest = np.concatenate(([0], (~found).cumsum()))[ends].astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.diff(s)) for s in sums), pa.ListArray.from_arrays(pa.array(rest), others)],
                                             ["row", "n_best", "count_sum", "others"])

    near = rows.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long, others array<struct<pair: long, times: long>>")
    near = settled(near, "looked-up")
    others = near.select("row", F.inline("others")).join(counts.where(F.col("documents") < least), "pair")
    others = others.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("documents") * F.col("times")).alias("count_sum"))
    return near.select("row", "n_best", "count_sum").union(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def read_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A sentencepiece model file's contents; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def alignment_statistics(documents: DataFrame, tokenizer: str, pieces: bytes, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 for each row.

    n_best and count_sum compare a document's links with the whole corpus (see `scored`). Rows keep
    null and repeated ids.
    """
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    rows = settled(aligned(documents, tokenizer, pieces).withColumn("groups_sha256", digest).drop("groups"), "alignment")
    found = scored(rows, pair_counts(rows, len(Pieces(pieces).bytes)), frequent)
    return rows.drop("pairs", "times").join(found, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers translate into each other in every document."""
    return alignment_statistics(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizer(), read_pieces())
