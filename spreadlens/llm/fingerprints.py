"""Similarity digests of documents from their most improbable byte windows.

Every window of 64 bytes gets a rank by the rarity of its entropy. A window that is the
rarest of its surroundings often enough is a feature; its hashes set bits in the current
Bloom filter, and a new filter is chained on when one is full. Two digests are alike as
far as their filters share more bits than chance would give them.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WINDOW = 64
#: Windows compared with each other, and how often one must be the rarest to count.
AROUND, OFTEN = 32, 8
FILTER_BITS, FEATURES, HASHES = 2048, 160, 5
#: Entropy of text windows is about normal around this many bits; far values are improbable.
USUAL, SPREAD = 3.75, 0.25
#: Bytes of text that are worked on at once.
BLOCK = 1 << 18

_RANK = (1000 * np.exp(-0.5 * ((np.arange(6001) / 1000 - USUAL) / SPREAD) ** 2)).round().astype(np.int64)
_MIX = np.random.default_rng(64).integers(1, 1 << 62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERM = np.append(0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))) / WINDOW
_GROWTH = np.diff(_TERM)


def window_entropy(data: np.ndarray) -> np.ndarray:
    """Entropy in bits of every window of 64 bytes, updated from one window to the next."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)  # equal bytes among the 63 next to each
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        before[gap:] += same
        after[:-gap] += same
    start = _TERM[np.bincount(data[:WINDOW], minlength=256)].sum()
    # The oldest byte leaves first. If the new one equals it, the counts that both see are the same.
    change = _GROWTH[before[WINDOW:]] - _GROWTH[after[: len(data) - WINDOW]]
    return np.log2(WINDOW) - np.append(start, start + np.cumsum(change))


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the feature windows in joined texts, and the text that each belongs to.

    A feature is the rarest of 32 neighbouring windows, the first of equals, at least 8 times;
    of a text with fewer windows, the rarest is one.
    """
    rank = _RANK[(window_entropy(data) * 1000).round().astype(np.int64).clip(0, 6000)]
    own = (rank << 32) + np.arange(len(rank))
    least, reach = own, 1
    while reach < AROUND:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    text = np.repeat(np.arange(len(starts)), ends - starts)[: len(least)]
    inside = np.arange(len(least)) + WINDOW + AROUND - 2 < ends[text]
    at, times = np.unique(least[inside] & 0xFFFFFFFF, return_counts=True)
    short = [own[a : b - WINDOW + 1].min() & 0xFFFFFFFF for a, b in zip(starts, ends) if b - a < WINDOW + AROUND - 1 + OFTEN]
    at = np.unique(np.append(at[times >= OFTEN], np.array(short, np.int64)))
    return at, np.searchsorted(ends, at, side="right")


def _all_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_features`, but a long text is read piece by piece, each with what surrounds it."""
    size = int(ends[-1])
    if len(ends) > 1 or size < 2 * BLOCK:
        return _features(data, starts, ends)
    cuts, found = [*range(0, size - BLOCK + 1, BLOCK), size], []
    for start, end in zip(cuts, cuts[1:-1] + [size]):
        low, high = max(0, start - AROUND + 1), min(size, end + WINDOW + AROUND)
        at = _features(np.append(data[low:high], np.zeros(AROUND, np.uint8)), np.array([0]), np.array([high - low]))[0] + low
        found.append(at[(at >= start) & (at < end)])
    at = np.concatenate(found)
    return at, np.zeros(len(at), np.int64)


def _hashed(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each window that starts at ``at``."""
    parts = [(data[some[:, None] + np.arange(WINDOW)] * _MIX).sum(1, dtype=np.uint64) for some in np.array_split(at, len(at) // 10_000 + 1)]
    hashed = np.concatenate(parts)
    return (hashed ^ (hashed >> np.uint64(31))) * _MIX[0]


def _block_digests(texts: list[bytes]) -> list[np.ndarray]:
    texts = [t if len(t) >= WINDOW else t.ljust(WINDOW, b"\0") for t in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts) + bytes(AROUND), np.uint8)
    at, text = _all_features(data, ends - sizes, ends)
    hashed = _hashed(data, at)
    count = np.bincount(text, minlength=len(texts))
    filters = -(-count // FEATURES)
    first = np.cumsum(filters) - filters
    row = first[text] + (np.arange(len(at)) - (np.cumsum(count) - count)[text]) // FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), np.uint8)
    for i in range(HASHES):
        bits[row, (hashed >> np.uint64(64 - 11 * (i + 1))) % np.uint64(FILTER_BITS)] = 1
    return np.split(np.packbits(bits, axis=1).view(np.uint64), first[1:])


def digests(texts: list[str | None]) -> list[np.ndarray]:
    """For each text its Bloom filters, rows of 32 unsigned 64-bit numbers; none for an empty or null text."""
    out, block, held = [np.zeros((0, FILTER_BITS // 64), np.uint64)] * len(texts), [], 0
    for i, text in enumerate([*texts, None]):
        if block and (i == len(texts) or held >= BLOCK):
            for j, filters in zip((j for j, _ in block), _block_digests([t for _, t in block])):
                out[j] = filters
            block, held = [], 0
        if text:
            block.append((i, text.encode()))
            held += len(block[-1][1])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how far each filter of the shorter digest is found again in its best match, beyond chance."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = sorted((a, b), key=len)
    own_a, own_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for one, n in zip(a, own_a):
        common = np.bitwise_count(one & b).sum(1, dtype=np.int64)
        chance, most = n * own_b / FILTER_BITS, np.minimum(n, own_b)
        total += float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return total / len(a)


def to_text(filters: np.ndarray) -> str:
    return b64encode(filters.tobytes()).decode()


def from_text(digest: str) -> np.ndarray:
    return np.frombuffer(b64decode(digest), np.uint64).reshape(-1, FILTER_BITS // 64)


def fingerprint(text: str | Column) -> Column:
    """The digest of each text as base64; empty for an empty or null text."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([*map(to_text, digests(texts.to_pylist()))], pa.string())

    return arrow_udf(of, "string").asNondeterministic()(text)


def fingerprint_likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one is null."""

    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([None if None in p else likeness(*map(from_text, p)) for p in pairs], pa.float64())

    return arrow_udf(of, "double")(a, b)
