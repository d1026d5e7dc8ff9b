"""Pack tokenised documents into training sequences of one length.

Documents longer than a window are first cut into full windows. What is left of
them, and all shorter documents, goes by best fit, longest first: a segment tree
over the remaining capacities finds the tightest open window. Windows that stay
too empty are taken apart and their tokens laid end to end, so only they are cut
at odd places.

Every task packs the rows that it reads, in pools of bounded size. Nothing is
shuffled, and a task that runs again on the same rows packs them alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quayside.llm.bpe import SPLIT, read_ranks
from quayside.llm.words import text_slices

WINDOW = 1024
END = 0
#: Tokens that are packed together.
POOL = 1 << 22
#: A window may leave one token in so many unused.
SLACK = 128


class Piece(NamedTuple):
    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that counts them."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(self.leaves)]

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: list[Piece], capacity: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take(self, needed: int) -> tuple[list[Piece], int] | None:
        """Remove the tightest window with room for ``needed`` tokens."""
        node = self.leaves + needed
        while not self.counts[node]:
            while node & 1:  # all of this subtree's parent was searched
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(pieces: list[Piece], window: int) -> Iterator[tuple[list[Piece], int]]:
    """Windows with their unused capacity; the longest pieces are placed first."""
    windows = OpenWindows(window)
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        own, capacity = windows.take(len(piece.ids)) or ([], window)
        own.append(piece)
        windows.put(own, capacity - len(piece.ids))
    for capacity, found in enumerate(windows.windows):
        yield from ((own, capacity) for own in found)


def _laid(pieces: list[Piece], window: int, to_end: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Pieces laid end to end and cut into full windows, and what is left.

    With ``to_end`` the rest is cut as well, at powers of two, which need no padding.
    """
    left, laid = sum(len(p.ids) for p in pieces), []
    queue = pieces[::-1]
    while left >= window or (to_end and left):
        own, room = [], min(window, 1 << left.bit_length() - 1)
        left -= room
        while room:
            piece = queue.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                queue.append(rest)
            own.append(piece)
            room -= len(piece.ids)
        laid.append(own)
    return laid, queue[::-1]


def _sequences(documents: Iterator[Piece], window: int) -> Iterator[list[Piece]]:
    """All tokens of the documents, each in one sequence of at most ``window``."""
    pool, held = [], 0
    for piece in documents:
        while len(piece.ids) >= window:
            full, piece = piece.cut(window)
            yield [full]
        if len(piece.ids):
            pool.append(piece)
            held += len(piece.ids)
        if held >= POOL:
            pool = yield from _packed(pool, window, False)
            held = sum(len(p.ids) for p in pool)
    yield from _packed(pool, window, True)


def _packed(pool: list[Piece], window: int, to_end: bool) -> Iterator[list[Piece]]:
    loose = []
    for own, unused in best_fit(pool, window):
        if unused * SLACK > window:
            loose += own
        else:
            yield own
    laid, rest = _laid(loose, window, to_end)
    yield from laid
    return rest


def pack_documents(docs: DataFrame, rank_file: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """Pack every text of ``docs(doc_id, text, ...)`` into sequences of ``window`` tokens.

    A document is its ids by the ranks of ``rank_file``, then ``end``; a null text
    is empty. Returns one row per piece of a document: doc_id, start (tokens of
    the document before it), length, ids (little-endian, 4 bytes each),
    doc_tokens, sequence_id and offset (place in the sequence, from 0 without
    gaps). Sequences are full but for less than 1% or, a few per task, as
    long as a smaller power of two. Other columns are ignored; rows that repeat a
    doc_id are packed each.

    Sequences depend on how Spark deals the rows to tasks, so write the result
    once instead of computing it again.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(read_ranks(rank_file)))
    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids = np.array([*encoder.value.encode((text or b"").decode()), end], np.uint32)
                    yield Piece(doc_id, len(ids), 0, ids)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_id_type, rows, held = None, [], 0

        def peeked() -> Iterator[pa.RecordBatch]:
            nonlocal doc_id_type
            for batch in batches:
                doc_id_type = batch.schema.field("doc_id").type
                yield batch

        def written() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [doc_id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3])]
            return pa.record_batch(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        first = TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(_sequences(documents(peeked()), window), first):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset))
                offset += len(p.ids)
            held += offset
            if held >= POOL // 4:
                yield written()
                rows, held = [], 0
        if rows:
            yield written()

    return docs.select("doc_id", "text").mapInArrow(packed, fields)


class _Encoder:
    """Ids of texts by a vocabulary's ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.encoding = ranks, None

    def encode(self, text: str) -> list[int]:
        # Built where it is used, once per worker.
        self.encoding = self.encoding or tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return self.encoding.encode_ordinary(text)
