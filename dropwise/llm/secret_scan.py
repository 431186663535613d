"""Find secrets in texts with fixed rules and with character Markov models.

The rules find assignments to secret names, access key ids and long hexadecimal strings. The
models find further random strings: one first-order character model describes random strings,
one ordinary identifiers and words, and a token is reported where the log-likelihood ratio of
the two, for each character, is high enough. Both are trained from labelled samples.

A span is (kind, start, end) in code points, end exclusive. Spans of the models never overlap
spans of the rules, which always stay.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What the models judge: long tokens that hold a letter and a digit, or both cases.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ORDINARY_TEXTS = 2_000
#: Least log-likelihood ratio for each character, in natural units.
LEAST_RATIO = 0.5


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the rules find, leftmost first within each kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


class MarkovRatio:
    """Log-likelihood ratio of two first-order character models over ASCII."""

    def __init__(self, samples: Iterable[tuple[str, int]], ordinary: np.ndarray | int = 0):
        """samples: (text, 1 for a random string or 0 for an ordinary identifier).
        ordinary: how often each character follows each other one in further ordinary identifiers."""
        counts = np.full((2, 128, 128), 0.05)
        counts[0] += ordinary
        for text, label in samples:
            codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
            np.add.at(counts[label], (codes[:-1], codes[1:]), 1)
        logs = np.log(counts / counts.sum(2, keepdims=True))
        self.ratio = logs[1] - logs[0]

    def __call__(self, token: str) -> float:
        """The mean over the token's characters; over 0 if it looks random."""
        codes = np.frombuffer(token.encode("ascii", "replace"), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def random_samples(count: int = 4_000, seed: int = 5) -> list[tuple[str, int]]:
    """Labelled strings drawn by a seeded generator: random keys over the alphabets that keys use,
    and plain decimal numbers, which are ordinary."""
    draw = random.Random(seed)
    letters = [string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_uppercase + string.digits,
               string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits]
    keys = [("".join(draw.choices(letters[i % len(letters)], k=32)), 1) for i in range(count)]
    return keys + [(str(draw.getrandbits(64)), 0) for _ in range(count // 4)]


def train(documents: DataFrame, texts: int = ORDINARY_TEXTS) -> MarkovRatio:
    """Train on random strings and on the words of at most `texts` texts, without what the rules find.

    Each different word counts once, so the model doesn't depend on how the texts are partitioned.
    """
    sample = documents.where(F.col("text").isNotNull()).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                for start, end, _ in sorted(rule_spans(text or ""), reverse=True):
                    text = text[:start] + " " + text[end:]
                found.update(w for w in re.findall(r"[A-Za-z0-9_-]{4,64}", text or "") if not TOKEN.fullmatch(w) or w.isalpha())
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((128, 128), np.int64)
        for batch in batches:
            codes = np.frombuffer("\n".join(batch.column(0).to_pylist()).encode("ascii"), np.uint8).astype(np.int64)
            counts += np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)
        counts[ord("\n")] = counts[:, ord("\n")] = 0  # between two words
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts.ravel()[seen])], ["pair", "n"])

    chosen = documents.join(F.broadcast(sample), "doc_id", "left_semi").select("text")
    found = chosen.mapInArrow(words, "word string").distinct().mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    ordinary = np.zeros(128 * 128)
    ordinary[[row.pair for row in found]] = [row.n for row in found]
    return MarkovRatio(random_samples(), ordinary.reshape(128, 128))


def all_spans(text: str, model: MarkovRatio) -> list[tuple[int, int, str]]:
    """The rules' spans and the random tokens beside them, by start and then by kind."""
    base = rule_spans(text)
    for m in TOKEN.finditer(text):
        token = m.group()
        plain = token.isdigit() or token.islower() and token.isalpha() or len(set(token)) < 8
        if not plain and all(m.end() <= a or b <= m.start() for a, b, _ in base) and model(token) >= LEAST_RATIO:
            base.append((m.start(), m.end(), "random"))
    return sorted(base, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(documents: DataFrame, model: MarkovRatio) -> DataFrame:
    """Spans of every row's whole text: their number by kind, a digest of the rules' spans, and all
    spans as text `kind:start:end`, joined by commas.

    Null and empty texts have no spans. Repeated rows stay repeated.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = all_spans(text or "", model)
                said = [f"{kind}:{a}:{b}" for a, b, kind in spans]
                base = ",".join(s for s in said if not s.startswith("random"))
                rows.append((*(sum(s[2] == k for s in spans) for k in KINDS), hashlib.sha256(base.encode()).hexdigest(), ",".join(said)))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    ).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return scan(documents, train(documents))
