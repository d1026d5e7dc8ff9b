"""Vectorised word hashes over batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Words are hashed to 64 bits by a
polynomial over their bytes, for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 15
_BREAKS = bytes(b == 0x20 or 0x09 <= b <= 0x0D for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit keys over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def hash_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start.

    The words of text ``i`` are ``hashes[first[i]:first[i + 1]]``.
    """
    joined = b" ".join([b"", *(t or b"" for t in texts), b""])
    breaks = np.frombuffer(joined.translate(_BREAKS), bool)
    edges = np.flatnonzero(breaks[1:] != breaks[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
    first = np.searchsorted(starts, text_starts)
    hashes = np.empty(len(starts), np.uint64)
    data = np.frombuffer(joined.lower(), np.uint8)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK)))
    longest = int((ends[cuts[1:] - 1] - starts[cuts[:-1]]).max(initial=0))
    up, down = powers(longest), powers(longest, _INVERSE)
    for a, b in zip(cuts[:-1], cuts[1:]):
        # A word's polynomial is the difference of two running sums, moved to power 0.
        begin, end = starts[a], ends[b - 1]
        sums = np.zeros(end - begin + 1, np.uint64)
        np.add(data[begin:end], np.uint64(1), out=sums[1:])
        sums[1:] *= up[: end - begin]
        np.cumsum(sums, out=sums)
        at = starts[a:b] - begin
        hashes[a:b] = (sums[ends[a:b] - begin] - sums[at]) * down[at]
    return mix(hashes), first


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 23) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Consecutive slices of a batch with the texts of each, of about ``most_bytes``."""
    sizes = batch.column(column).cast(pa.large_binary())
    lengths = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]) if len(sizes) else np.empty(0, np.int64)
    part = np.cumsum(lengths) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a), sizes.slice(a, b - a).to_pylist()


def hash_bytes(items: list[bytes]) -> np.ndarray:
    """64-bit hash of each non-empty byte string."""
    lengths = np.fromiter(map(len, items), np.int64, len(items))
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(items), np.uint8).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(data * powers(int(lengths.max()))[place], starts))
