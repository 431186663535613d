"""Hash the words of many texts at once with numpy, inside Spark tasks.

Texts stay UTF-8 bytes. A word is a maximal run of bytes that are no separators; A-Z count as
a-z. Equal words have equal 64-bit hashes in every task. Null texts are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
BLOCK_BYTES = 1 << 18
SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of whole texts with about `limit` bytes.
    A longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words


class WordHasher:
    """Cuts texts into words and hashes them. Make one in each task."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        code[ord("A"):ord("Z") + 1] = code[ord("a"):ord("z") + 1]
        self.code, self.inside = code, np.ones(256, bool)
        self.inside[list(separators)] = False
        self.power = self.inverse = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if n > len(self.power):
            base = 0x9E3779B97F4A7C15
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            back = np.full(len(steps), pow(base, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.power, self.inverse = np.cumprod(steps), np.cumprod(back)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which `span` takes the hash of any span of these bytes."""
        self._reach(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.code[data] * self.power[:len(data)], out=sums[1:])
        return sums

    def span(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (sums[ends] - sums[starts]) * self.inverse[starts]

    def words(self, data: np.ndarray, offsets: np.ndarray, sums: np.ndarray | None = None) -> Words:
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.inside[data]
        border = np.zeros(n + 1, bool)
        border[offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
        hashes = self.span(self.sums(data) if sums is None else sums, starts, ends)
        hashes = mix(hashes ^ ((ends - starts).astype(np.uint64) << np.uint64(1)))
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` neighbouring words."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += hashes[i:i + n] * mix(np.uint64([i + 1]))[0].__or__(np.uint64(1))
    return mix(total)


def shingle_sets(words: Words, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's set of word shingles as sorted hashes. Fewer words than `length` are one
    shingle; no words are an empty set."""
    runs = run_hashes(words.hashes, length)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= length:
            found = np.sort(runs[a:b - length + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield run_hashes(words.hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)
