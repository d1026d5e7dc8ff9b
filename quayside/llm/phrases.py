"""Phrases whose words stand together more often than they would by chance.

Frequent phrases are mined from a sample first: it proposes words and phrases
that are likely frequent. One pass over all texts then counts every phrase whose
parts were all proposed. These include the negative border, the phrases just
outside the proposal. Where a part of the border turns out to be frequent after
all, it joins the proposal and a further pass counts the phrases that it opens
up, until nothing new appears. The result is thus exact, whatever the sample
missed.

Most of the border is rare, so these passes count 64-bit keys of phrases, which
shuffle far less than text. Keys that collide can only look too frequent; a last
pass counts the words themselves of all phrases whose key is frequent.

Proposals travel as a bitmap of fixed size over the keys. A false hit only means
that a phrase is counted without need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.stored import stored
from quayside.llm.words import hash_bytes, mix, text_slices

UNKNOWN = "und"
#: One document in so many is in the sample, and how often the sample must hold what it proposes.
SAMPLED, PROPOSED = 8, 2
#: Positions of the proposal's bitmap, as a power of two (8 MB).
BITS = 26
#: Parts into which the ranking of one language is split.
SALTS = 64
_SPACE = pa.scalar(b" ", pa.large_binary())
_NEXT = np.uint64(0xD1342543DE82EF95)
#: Bytes of text whose phrases are combined before they are shuffled.
_SLICE = 1 << 24

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_WORD, _PIECE = np.ones(256, bool), np.zeros(256, bool)
_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WORD[[*b" \t"]] = False
_WORD[_PIECE] = False


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in order, and whether it shares its piece with the next."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    inside = _WORD[data]
    edge = np.diff(inside.view(np.int8))
    starts, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_LOWERED[data[inside]])]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    piece = np.cumsum(_PIECE[data], dtype=np.int32)[starts]
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.append(piece[1:] == piece[:-1], False)[: len(starts)]


def _proposed(bitmap: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Which phrases the bitmap proposes; all, if there is none."""
    if bitmap is None:
        return np.ones(len(keys), bool)
    place = keys >> np.uint64(64 - BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _keyed(lang: str, texts: list[bytes], longest: int) -> tuple[pa.Array, np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """Distinct words, the number of each word in order, and per size the key of each phrase and whether it lies in one piece."""
    words, codes, linked = _words(texts)

    def phrases() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        own = mix(hash_bytes(words.to_pylist()) + hash_bytes([b"lang " + lang.encode()]))[codes]
        keys, whole = own, np.ones(len(codes), bool)
        for size in range(1, min(longest, len(codes)) + 1):
            yield size, keys, whole
            keys = mix(keys[:-1] * _NEXT + own[size:])
            whole = whole[:-1] & linked[size - 1 : len(linked) - 1]

    return words, codes, phrases() if len(codes) else iter(())


def _by_language(docs: DataFrame, made: Callable[[str, list[bytes]], Iterator[pa.RecordBatch]], fields: str) -> DataFrame:
    """What ``made`` gives for the texts of each language in each slice of ``docs(lang, text)``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", _SLICE):
                langs = part.column("lang").to_pylist()
                for lang in sorted(set(langs)):
                    yield from made(lang, [t for t, own in zip(texts, langs) if own == lang])

    return docs.mapInArrow(each, fields)


def _bitmaps(docs: DataFrame, least: int, longest: int, upto: int, now: np.ndarray | None = None, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of frequent phrases that ``now`` opens up and ``before`` did not: all, and those shorter than ``longest``.

    Single words are counted if there is no ``before``. At most two rows for each 64 places reach the driver.
    """
    sent = docs.sparkSession.sparkContext.broadcast((now, before))

    def counted(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        now, before = sent.value
        parts = None
        for size, keys, whole in _keyed(lang, texts, upto)[2]:
            if size > 1:
                opened, old = ((p := _proposed(bitmap, parts))[:-1] & p[1:] for bitmap in (now, before))
                whole = whole & opened if before is None else whole & opened & ~old
            if size > 1 or before is None:
                # The lowest bit tells phrases of full length.
                found, n = np.unique(keys[whole] & ~np.uint64(1) | np.uint64(size == longest), return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])
            parts = keys

    counts = _by_language(docs, counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("key", 64 - BITS)
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - BITS}) & 63))")
    frequent = counts.where(F.col("n") >= least).groupBy(F.shiftright(place, 6).alias("at"), F.expr("key & 1").alias("full"))
    # Storing the few rows frees the shuffle files of the pass before the next begins.
    rows = stored(frequent.agg(F.bit_or(bit).alias("bits")), "phrase-keys").toArrow()
    at, full, bits = (rows[c].to_numpy() for c in ("at", "full", "bits"))
    maps = np.zeros((2, 1 << (BITS - 6)), np.uint64)
    maps[full, at] = bits.view(np.uint64)
    return maps[0] | maps[1], maps[0]


def _exact(docs: DataFrame, longest: int, wanted: np.ndarray) -> DataFrame:
    """Exact counts of the phrases whose keys are in the bitmap; the empty phrase counts all words."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def counted(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        def batch(phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.repeat(lang, len(n)), phrases.cast(pa.binary()), pa.repeat(pa.scalar(size, pa.int32()), len(n)), pa.array(n.astype(np.int64))]
            return pa.record_batch(columns, names=["lang", "phrase", "size", "n"])

        words, codes, phrases = _keyed(lang, texts, longest)
        yield batch(pa.array([b""]), 0, np.array([len(codes)]))
        for size, keys, whole in phrases:
            at = np.flatnonzero(whole & _proposed(sent.value, keys))
            distinct = np.zeros(len(at), np.int64)
            for k in range(size):
                _, first, distinct, n = np.unique(distinct * len(words) + codes[at + k], return_index=True, return_inverse=True, return_counts=True)
            first = at[first]
            if len(first):
                yield batch(pc.binary_join_element_wise(*(words.take(codes[first + k]) for k in range(size)), _SPACE), size, n)

    return _by_language(docs, counted, "lang string, phrase binary, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """Every phrase of up to ``longest`` words that its language holds ``least`` times.

    Takes ``docs(lang, text, ...)``; a null text is empty, a null language is
    ``und``. Returns lang, phrase (its words joined by spaces), size (in words)
    and n; the phrase of size 0 holds the number of all words of its language.
    Memory does not grow with the number of phrases. With more frequent phrases
    than the bitmap has places, more of the others are counted in vain.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    before, (now, _) = None, _bitmaps(sample, PROPOSED, longest, longest - 1)
    wanted = np.zeros_like(now)
    while before is None or (now != before).any():
        found, parts = _bitmaps(docs, least, longest, longest, now, before)
        wanted |= found
        before, now = now, now | parts
    counts = _exact(docs, longest, wanted).where((F.col("n") >= least) | (F.col("size") == 0))
    return stored(counts.withColumn("phrase", F.col("phrase").cast("string")), "frequent-phrases")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, inside_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language of ``docs(lang, text, ...)`` that hold together best.

    A phrase of 2 to ``longest`` words is cut in two after its first k words.
    With a, l and r the counts of the phrase and of both parts, the cut scores
    a * a / (l * r) in millionths, rounded down; the lowest cut counts, the
    first of equals. A phrase goes if one longer frequent phrase that holds it
    makes up ``inside_percent`` of its occurrences. Returns lang, rank, phrase,
    a, l, r, n (words of the language) and score. Ranked by score, then a, both
    descending, then phrase. Languages without such phrases are absent. Repeated
    rows count each time; other columns are ignored.
    """
    found = frequent_phrases(docs, least, longest)
    words = F.split("phrase", " ")
    phrases = found.where("size > 1").withColumnsRenamed({"n": "a"}).withColumn("words", words)
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # Decimals of 38 digits hold the products exactly.
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"above": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "below": exact("l") * exact("r")})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.expr("filter(flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' ')))), p -> p <> phrase)")
    inner = phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    for salt in ([F.pmod(F.xxhash64("phrase"), F.lit(SALTS))], []):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *salt).orderBy(*order))).where(F.col("rank") <= most)
    totals = found.where("size = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
