"""Score toxicity with a small bidirectional gated recurrent network with attention pooling.

Each word enters as the sum of learnt vectors: one for the whole word and one for each of its
leading character runs and its last characters, so that inflected or disguised forms of a word
share what was learnt. Overlapping windows of words pass through a forward and a backward
recurrent layer; attention weights pool a window's states into one logit. A text's score is that
of its most toxic window, and every window is scored.

The network is trained with numpy on a bounded sample of labelled texts. As labels are given for
whole texts, each pass trains on the window that speaks most for toxicity in each text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import held_out, training_sample
from .memory import release_memory
from .words import NOT_ALPHANUMERIC, WordHasher, text_blocks

TRAINING_ROWS = 6_000
THRESHOLD = 0.5
WINDOW, STEP = 32, 16
ROWS, WIDTH, HIDDEN = 1 << 16, 8, 8
LEADING = (3, 4, 5, 6)
PER_WORD = 2 + len(LEADING)
BATCH = 512


def word_inputs(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, rows of the input table for each word, first word of each text)."""
    for first, data, offsets in text_blocks(texts):
        sums = hasher.sums(data)
        words = hasher.words(data, offsets, sums)
        parts = [words.hashes]
        for k in LEADING:
            ends = np.minimum(words.starts + k, words.ends)
            parts.append(hasher.span(sums, words.starts, ends) + np.uint64(k))
        parts.append(hasher.span(sums, np.maximum(words.ends - 3, words.starts), words.ends))
        salted = [(p * np.uint64(0x9E3779B97F4A7C15 + 2 * i)) >> np.uint64(48) for i, p in enumerate(parts)]
        yield first, np.stack(salted, 1).astype(np.int32), words.first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, text) of all overlapping windows; a text without words has none."""
    size = np.diff(first)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(size)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = first[:-1][text] + at * STEP
    return start, np.minimum(WINDOW, first[1:][text] - start), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The parameters, with the forward pass and its gradient."""

    def __init__(self, table: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
        self.p = {"table": table, "inner": draw(2, WIDTH, 3 * HIDDEN), "loop": draw(2, HIDDEN, 3 * HIDDEN),
                  "shift": np.zeros((2, 3 * HIDDEN), np.float32), "look": np.zeros(2 * HIDDEN, np.float32),
                  "out": draw(2 * HIDDEN, 1)[:, 0], "bias": np.zeros(1, np.float32)}

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        total = np.zeros((len(inputs), WIDTH), self.p["table"].dtype)
        for at in range(0, len(inputs), 1 << 14):
            for k in range(PER_WORD):
                total[at:at + (1 << 14)] += self.p["table"][inputs[at:at + (1 << 14), k]]
        return total

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows: x is (WINDOW, n, WIDTH), mask (WINDOW, n, 1) is 0 after a window's end."""
        p, n, h = self.p, x.shape[1], HIDDEN
        states, saved = np.empty((WINDOW, n, 2 * h), np.float32), {}
        for d in (0, 1):
            entry = x @ p["inner"][d] + p["shift"][d]
            state = np.zeros((n, h), np.float32)
            for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
                back = state @ p["loop"][d]
                gates = sigmoid(entry[t, :, :2 * h] + back[:, :2 * h])
                fresh = np.tanh(entry[t, :, 2 * h:] + gates[:, h:] * back[:, 2 * h:])
                if keep:
                    saved[d, t] = state, back, gates, fresh
                state = state + mask[t] * gates[:, :h] * (fresh - state)
                states[t, :, d * h:(d + 1) * h] = state
        weight = states @ p["look"] + np.where(mask[..., 0] > 0, np.float32(0), np.float32(-1e9))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ p["out"] + p["bias"], {"steps": saved, "states": states, "weight": weight, "pooled": pooled}

    def gradient(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss by parameter, and by x."""
        p, h = self.p, HIDDEN
        logit, kept = self.forward(x, mask, keep=True)
        error = ((sigmoid(logit) - label) / len(label)).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        g = {k: np.zeros_like(v) for k, v in p.items() if k != "table"}
        g["out"], g["bias"] = kept["pooled"].T @ error, error.sum(keepdims=True)
        by_pooled = error[:, None] * p["out"]
        by_weight = np.einsum("tnh,nh->tn", states, by_pooled)
        by_look = weight * (by_weight - (weight * by_weight).sum(0))
        g["look"] = np.einsum("tn,tnh->h", by_look, states)
        by_states = weight[..., None] * by_pooled + by_look[..., None] * p["look"]
        by_x = np.zeros_like(x)
        for d in (0, 1):
            later = np.zeros((x.shape[1], h), np.float32)
            for t in range(WINDOW - 1, -1, -1) if d == 0 else range(WINDOW):
                state, back, gates, fresh = kept["steps"][d, t]
                later = later + by_states[t, :, d * h:(d + 1) * h]
                take, reset, m = gates[:, :h], gates[:, h:], mask[t]
                by_fresh = later * m * take * (1 - fresh ** 2)
                by_take = later * m * (fresh - state) * take * (1 - take)
                by_reset = by_fresh * back[:, 2 * h:] * reset * (1 - reset)
                by_entry = np.concatenate([by_take, by_reset, by_fresh], 1)
                by_back = np.concatenate([by_take, by_reset, by_fresh * reset], 1)
                g["inner"][d] += x[t].T @ by_entry
                g["shift"][d] += by_entry.sum(0)
                g["loop"][d] += state.T @ by_back
                by_x[t] += by_entry @ p["inner"][d].T
                later = later * (1 - m * take) + by_back @ p["loop"][d].T
        return g, by_x


def gather(vectors: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' vectors and mask for the network, and the index of each word."""
    step = np.arange(WINDOW)[:, None]
    index = np.minimum(start + step, start + length - 1)
    return vectors[index], (step < length).astype(np.float32)[..., None], index


def window_logits(network: Network, vectors: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.float32), *(
        network.forward(*gather(vectors, start[i:i + BATCH], length[i:i + BATCH])[:2])[0] for i in range(0, len(start), BATCH))])


def evidence(inputs: np.ndarray, text: np.ndarray, label: np.ndarray) -> np.ndarray:
    """A first table: how much likelier toxic texts hold a word or character run, in its first column."""
    counts = np.zeros((2, ROWS))
    for k in range(PER_WORD):
        seen = np.unique(text.astype(np.int64) * ROWS + inputs[:, k])
        np.add.at(counts, (label[seen // ROWS], seen % ROWS), 1)
    share = (counts + 0.5) / (np.bincount(label, minlength=2)[:, None] + 1)
    table = np.random.default_rng(3).normal(0, 0.05, (ROWS, WIDTH)).astype(np.float32)
    table[:, 0] = np.clip(np.log(share[1] / share[0]), -1, 3) * (counts.sum(0) > 2) / 3
    return table


def fit(texts: pa.Array, label: np.ndarray, passes: int = 8, batch: int = 128, rate: float = 0.01) -> Network:
    """Train on labelled texts. Without both labels the network says one half everywhere."""
    parts, firsts, total = [np.zeros((0, PER_WORD), np.int32)], [np.zeros(1, np.int64)], 0
    for _, inputs, first in word_inputs(texts, WordHasher(NOT_ALPHANUMERIC)):
        parts.append(inputs)
        firsts.append(first[1:] + total)
        total += len(inputs)
    inputs, first = np.concatenate(parts), np.concatenate(firsts)
    start, length, text = windows(first)
    if len(start) == 0 or len(set(label.tolist())) < 2:
        network = Network(np.zeros((ROWS, WIDTH), np.float32))
        network.p["out"][:] = 0
        return network
    network = Network(evidence(inputs, np.repeat(np.arange(len(label)), np.diff(first)), label))
    rng, moments, steps = np.random.default_rng(11), {}, 0
    border = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    for turn in range(passes):
        vectors = network.embed(inputs)
        if turn == 0:
            peak = np.maximum.reduceat(vectors[:, 0], start)  # from each start to the next
            speaks = np.maximum(peak, np.append(np.where(text[1:] == text[:-1], peak[1:], -9), -9))
        else:
            speaks = window_logits(network, vectors, start, length)
        order = np.lexsort((-speaks, text))
        chosen = order[border]
        other = rng.integers(0, len(start), len(chosen) // 2)
        chosen = rng.permutation(np.concatenate([chosen, other[label[text[other]] == 0]]))
        for i in range(0, len(chosen), batch):
            at = chosen[i:i + batch]
            x, mask, index = gather(vectors, start[at], length[at])
            x = network.embed(inputs[index.ravel()]).reshape(x.shape)
            grads, by_x = network.gradient(x, mask, label[text[at]])
            steps += 1
            for k, g in grads.items():
                m, v = moments.get(k, (0, 0))
                moments[k] = m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                network.p[k] -= (rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-6)).astype(np.float32)
            flat = (by_x * mask).reshape(-1, WIDTH)
            for k in range(PER_WORD):
                np.add.at(network.p["table"], inputs[index.ravel(), k], -20 * rate * flat)
    return network


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Train on at most `rows` labelled documents, in one task; the driver gets the parameters."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        network = fit(pa.array([text for text, _ in rows], pa.string()), np.array([label for _, label in rows], np.int64))
        del rows
        release_memory()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network.p)], pa.binary())], ["parameters"])

    sample = training_sample(documents, labels, "toxic", rows).select(F.coalesce("text", F.lit("")).alias("text"), "label")
    found = sample.repartition(1).mapInArrow(learn, "parameters binary").collect()
    network = fit(pa.array([], pa.string()), np.zeros(0, np.int64))
    if found:
        network.p = pickle.loads(found[0].parameters)
    return network


def score_texts(network: Network, texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """The score of each text's most toxic window; 0 for texts without words."""
    result = np.zeros(len(texts))
    for at, inputs, first in word_inputs(texts, hasher):
        start, length, text = windows(first)
        if len(start):
            logits = window_logits(network, network.embed(inputs), start, length)
            border = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
            result[at + text[border]] = sigmoid(np.maximum.reduceat(logits, border).astype(np.float64))
    return result


def score(documents: DataFrame, network: Network) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is more toxic) and predicted for every row.

    Null and empty texts score 0. Repeated rows stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network.p)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own = WordHasher(NOT_ALPHANUMERIC), Network(shared.value["table"])
        own.p = shared.value
        for batch in batches:
            found = score_texts(own, batch.column(2), hasher)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])
        release_memory()

    return documents.select("doc_id", held_out(documents["doc_id"]).alias("held_out"), "text").mapInArrow(
        rate, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic(documents: DataFrame, network: Network) -> DataFrame:
    """The rows, with all their columns, whose text isn't predicted toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(network.p)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own = WordHasher(NOT_ALPHANUMERIC), Network(shared.value["table"])
        own.p = shared.value
        for batch in batches:
            yield batch.filter(pa.array(score_texts(own, batch.column("text"), hasher) < THRESHOLD))
        release_memory()

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return score(documents, train(documents, spark.read.parquet(f"{tables}/labels.parquet")))
