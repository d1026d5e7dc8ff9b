"""Byte-level BPE encoding and decoding.

Texts are split into pre-tokens. One that is a vocabulary entry as it stands is
found by a minimal perfect hash; any other is merged from its bytes, which form
a linked list, with a heap of the pairs that the vocabulary can join.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quayside.llm.words import hash_bytes, mix, text_slices

# How texts are split for the rank files that this module reads.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most words that a worker remembers with their ids, in about 300 MB.
REMEMBERED = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PerfectHash:
    """Maps each of n keys to its own slot of n; other keys land anywhere.

    Keys fall into small groups. The largest group is placed first; each gets
    the first seed that sends its keys to free slots. A group of one key simply
    names a free slot (as -1 - slot).
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.n, hashes = len(keys), hash_bytes(keys)
        self.groups = max(1, self.n // 4)
        group = (hashes % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(group, minlength=self.groups))[:-1])
        self.seeds, free = np.zeros(self.groups, np.int64), np.ones(self.n, bool)
        sized = sorted(range(self.groups), key=lambda g: -len(members[g]))
        for g in sized:
            own = hashes[members[g]]
            if len(own) < 2:
                break
            first = 0
            while True:
                seeds = np.arange(first, first + 256)
                slots = self._slots(own, seeds[:, None])
                ordered = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (np.diff(ordered, axis=1) > 0).all(axis=1)
                if fits.any():
                    at = int(fits.argmax())
                    self.seeds[g], free[slots[at]] = seeds[at], False
                    break
                first += 256
        singles = [g for g in sized if len(members[g]) == 1]
        self.seeds[singles] = -1 - np.flatnonzero(free)[: len(singles)]

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(hashes + (seeds.astype(np.uint64) + np.uint64(1)) * _STEP) % np.uint64(self.n)).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        hashes = hash_bytes(keys)
        seeds = self.seeds[(hashes % np.uint64(self.groups)).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, self._slots(hashes, np.maximum(seeds, 0)))


class Codec:
    """Encodes texts by the ranks of a vocabulary, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT) -> None:
        self.ranks, self.pattern = ranks, pattern
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.names = {rank: str(rank) for rank in ranks.values()}
        self.known: dict[str, tuple[int, str, bytes]] = {}
        self.hash = PerfectHash([*ranks])
        self.slots: list[bytes] = [b""] * len(ranks)
        for token, slot in zip(ranks, self.hash.slots([*ranks]).tolist()):
            self.slots[slot] = token

    def merged(self, piece: bytes) -> list[int]:
        """Ids of a pre-token: the pair of the lowest rank is joined first, the leftmost of equals."""
        n, rank = len(piece), self.ranks.get
        after, before = [*range(1, n + 1)], [*range(-1, n)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if middle in (0, n) or after[middle] != end:
                continue  # one of its parts has been joined otherwise
            after[start], after[middle], before[end] = end, 0, start
            if end < n and (r := rank(piece[start : after[end]])) is not None:
                heappush(heap, (r, start, after[end]))
            if start and (r := rank(piece[before[start] : end])) is not None:
                heappush(heap, (r, before[start], end))
        ids, start = [], 0
        while start < n:
            ids.append(self.ranks[piece[start : after[start]]])
            start = after[start]
        return ids

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each pre-token."""
        data = [p.encode() for p in pieces]
        slots = self.hash.slots(data).tolist() if data else []
        return [[self.ranks[d]] if self.slots[s] == d else self.merged(d) for d, s in zip(data, slots)]

    def _words(self, text: str) -> list[str]:
        """Parts of a text that no pre-token crosses. None spans a single space or line feed."""
        if " ".join(text.split()) != text.replace("\n", " "):
            return self.split(text)
        return text.replace(" ", "\r ").replace("\n", "\r\n\r").split("\r") if text else []

    def look_up(self, texts: list[str]) -> list[list[tuple[int, str, bytes]]]:
        """For each word of each text the number of its ids, these in decimal, and the bytes that they decode to."""
        texts = [*map(self._words, texts)]
        words = {w for text in texts for w in text}
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, [*words]
        pieces = [self.split(w) for w in new]
        ids = iter(self.encode_pieces([p for each in pieces for p in each]))
        for w, each in zip(new, pieces):
            own = [i for _ in each for i in next(ids)]
            self.known[w] = len(own), ",".join(map(self.names.__getitem__, own)), self.decode(own)
        return [[*map(self.known.__getitem__, text)] for text in texts]

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return [int(i) for _, written, _ in self.look_up([text])[0] if written for i in written.split(",")]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text of ``docs(doc_id, text, ...)``.

    Returns one row per input row: doc_id, n_tokens, ids_sha256 (of the decimal
    ids joined by commas) and decoded_sha256 (of the bytes that the ids decode
    to). A null text is an empty one, without tokens. Other columns are ignored.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(rank_file)))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec.value
        for batch in batches:
            for part, texts in text_slices(batch, "text", 1 << 20):
                rows = []
                for words in own.look_up([(text or b"").decode() for text in texts]):
                    # A word may be empty, where a text starts or ends with a line feed.
                    listed = ",".join([written for _, written, _ in words if written]).encode()
                    decoded = b"".join([data for _, _, data in words])
                    rows.append((sum([n for n, _, _ in words]), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                counts, encoded, decoded = zip(*rows)
                yield pa.record_batch([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
