"""Suffix arrays by induced sorting, with numpy operations on whole buckets."""

from __future__ import annotations

import numpy as np


def larger_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is larger than the next one. The last suffix is."""
    n = len(text)
    step = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # ends of runs of one symbol
    end = step[np.searchsorted(step, np.arange(n))]
    return text[end] > np.append(text, -1)[end + 1]


def deal(found: np.ndarray, symbols: np.ndarray, slots: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Put suffixes into the next free places of their symbols' buckets, in the order given."""
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    count = np.diff(np.append(first, len(ordered)))
    within = np.arange(len(ordered)) - np.repeat(first, count)
    found[slots[ordered] + step * within] = suffixes[order]
    slots[ordered[first]] += step * count


def induce(text: np.ndarray, larger: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    Going up through the buckets, each suffix places the larger-type suffix before it; going down,
    the smaller-type one. Runs of one symbol feed their own bucket, wave by wave.
    """
    n = len(text)
    size = np.bincount(text)
    tail = np.cumsum(size)
    head = tail - size
    found = np.full(n, -1, np.int64)
    by_symbol = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, len(size))))
    free = head.copy()
    deal(found, text[n - 1:], free, np.array([n - 1]), 1)  # before the end of the text
    for c in np.flatnonzero(size):
        at = head[c]
        while at < free[c]:
            some, at = found[at:free[c]], free[c]
            place_before(found, text, larger, some, free, 1)
        place_before(found, text, larger, by_symbol[c], free, 1)
    free = tail - 1
    for c in np.flatnonzero(size)[::-1]:
        at = tail[c] - 1
        smallest_larger = head[c] + np.count_nonzero(larger[found[head[c]:tail[c]]] & (found[head[c]:tail[c]] >= 0))
        while at > free[c]:
            some, at = found[free[c] + 1:at + 1][::-1], free[c]
            place_before(found, text, ~larger, some, free, -1)
        place_before(found, text, ~larger, found[head[c]:smallest_larger][::-1], free, -1)
    return found


def place_before(found: np.ndarray, text: np.ndarray, wanted: np.ndarray, suffixes: np.ndarray, slots: np.ndarray, step: int) -> None:
    before = suffixes[suffixes > 0] - 1
    before = before[wanted[before]]
    if len(before):
        deal(found, text[before], slots, before, step)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first `depth` symbols at least.

    text: small non-negative integers. Leftmost smaller suffixes are sorted first: induced sorting
    orders the substrings between them, which get their ranks as names, and the shorter text of
    names is sorted in turn by doubling the number of names compared, up to `depth` symbols.
    """
    text = text.astype(np.int16)
    n = len(text)
    if n < 2:
        return np.arange(n)
    larger = larger_types(text)
    leftmost = np.flatnonzero(~larger[1:] & larger[:-1]) + 1
    if not len(leftmost):
        return induce(text, larger, leftmost)
    rough = induce(text, larger, leftmost[np.argsort(text[leftmost], kind="stable")])
    place = np.full(n, -1, np.int64)
    place[leftmost] = np.arange(len(leftmost))
    order = place[rough]
    order = order[order >= 0]
    # equal substrings have equal hashes; the last one ends the text and equals no other
    power = np.cumprod(np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64))
    inverse = np.cumprod(np.full(n + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(7)) ** np.uint64(5) * power[:n]))
    ends = np.append(leftmost[1:] + 1, n)
    hashes = (sums[ends] - sums[leftmost]) * inverse[leftmost] + (ends - leftmost).astype(np.uint64)
    hashes[-1] = ~hashes[-1]
    name = np.empty(len(leftmost), np.int64)
    name[order] = np.cumsum(np.append(False, hashes[order[1:]] != hashes[order[:-1]]))
    reach, span = np.append(leftmost, n), 1
    while name.max() + 1 < len(name) and np.min(reach[span:] - reach[:-span], initial=depth) < depth:
        following = np.append(name[span:], np.full(min(span, len(name)), -1)) + 1
        key = name * (len(name) + 1) + following
        order = np.argsort(key, kind="stable")
        name[order] = np.cumsum(np.append(False, key[order[1:]] != key[order[:-1]]))
        span *= 2
    return induce(text, larger, leftmost[np.argsort(name, kind="stable")])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, step: int = 1) -> np.ndarray:
    """For each position in the text, the length of the prefix that its suffix shares with the one
    before it in the order, in whole steps and up to `limit`."""
    common = np.zeros(len(text), np.int64)
    a, b = order[1:], order[:-1]
    padded = np.concatenate([text, np.arange(-1, -limit - step - 1, -1)]).astype(np.uint64)
    runs = np.zeros(len(padded) - step + 1, np.uint64)  # a hash of the next `step` symbols
    for k in range(step):
        runs = (runs + padded[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    for k in range(0, limit, step):
        same = runs[a + k] == runs[b + k]
        a, b = a[same], b[same]
        if not len(a):
            break
        common[a] = k + step
    return common
