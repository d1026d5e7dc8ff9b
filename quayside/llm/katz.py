"""A word-pair language model with Katz backoff, counted over a whole corpus.

P(w | h) is the discounted share of w among the words that followed h, if the
pair was seen in training; otherwise it is weight(h) * P(w), where the weight
makes the probabilities after h sum to one. P(w) in turn is discounted, and one
unknown word gets what that leaves.

Counts and weights are stored as tables keyed by 64-bit hashes; no table has to
fit on one machine. As every word but the last is also a history, the recursion
for a text is summed as

    sum of log P(w) + log weight(h)  over all tokens, plus
    log P(w | h) - log P(w) - log weight(h)  over the tokens whose pair is stored.

Pairs are weighed and looked up in parts, by their first word, so that only one part's
tables and shuffle files lie on disk at a time. Each part reads the texts again.

The most frequent words and pairs, a bounded number that makes up most of any
text, are sent to every task and looked up there, both for texts and for the stored
pairs. All others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.stored import discard, stored
from quayside.llm.words import hash_words, text_slices

START, END = np.uint64(1), np.uint64(2)
#: Good-Turing discounts apply to counts up to this one.
DISCOUNTED = 5
#: Most words, and most pairs, that every task holds in memory.
FREQUENT = 1 << 19
#: Parts that the pairs are split into, by the hash of their first word.
PARTS = 4
#: What is summed over the tokens of a text.
SUMS = ["n_tokens", "n_known", "base_score", "score"]
_compact = partial(stored, compression="zstd")


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts, what precedes each, and the number of tokens per text.

    The start mark precedes a text's first word; its last token is the end mark.
    """
    hashes, first = hash_words(texts)
    return np.insert(hashes, first[:-1], START), np.insert(hashes, first[1:], END), np.diff(first) + 1


def _in_part(h: np.ndarray, part: int) -> np.ndarray:
    return h % np.uint64(PARTS) == part


def _pair_key(h: np.ndarray, w: np.ndarray) -> np.ndarray:
    """One key for two hashes; ``_pair_column`` gives the same."""
    return h ^ (w << np.uint64(1) | w >> np.uint64(63))


def _pair_column() -> Column:
    return F.col("h").bitwiseXOR(F.shiftleft("w", 1).bitwiseOR(F.shiftrightunsigned("w", 63)))


def _counted(width: int, part: int = 0):
    """Distinct words (width 1) or pairs of one part (width 2) of each slice of texts, with their number."""
    names = ["h", "w"][-width:]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                h, w, _ = _tokens(texts)
                if width == 2:
                    here = _in_part(h, part)
                    h, w = h[here], w[here]
                keys = w if width == 1 else _pair_key(h, w)
                order = np.argsort(keys)
                ordered = keys[order]
                new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
                found = [c[order[new]].view(np.int64) for c in (h, w)[-width:]]
                yield pa.record_batch([*map(pa.array, found), pa.array(np.diff(np.append(new, len(keys))), pa.int64())], names=[*names, "n"])

    return lambda docs: docs.select("text").mapInArrow(counted, ", ".join(f"{c} long" for c in [*names, "n"]))


@dataclass(frozen=True)
class Frequent:
    """The most frequent keys of a table with their values."""

    keys: pd.Index
    values: np.ndarray  # (keys, columns)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``keys`` are held, and the place of each of those."""
        at = self.keys.get_indexer(keys.view(np.int64))
        held = at >= 0
        return held, at[held]


def _least_count(table: DataFrame, most: int) -> float:
    """A count ``c`` that at most ``most`` rows of ``table`` reach.

    It is found from the number of rows in each eighth of a doubling.
    """
    sizes = table.groupBy(F.floor(F.log2("c") * 8).alias("size")).agg(F.count("*").alias("rows"), F.min("c").alias("least"))
    above, least = 0, float("inf")
    for r in sorted(sizes.collect(), reverse=True):
        above += r["rows"]
        if above > most:
            break
        least = r["least"]
    return least


def _held(table: DataFrame, columns: list[str]) -> Frequent:
    """The rows of ``table(key, ...)``, which are few, for every task to hold."""
    rows = table.select("key", *columns).toArrow()
    return Frequent(pd.Index(rows["key"].to_numpy()), np.column_stack([rows[c].to_numpy() for c in columns]).astype(float))


def _together(tables: list[Frequent]) -> Frequent:
    """One table of the keys of several."""
    return Frequent(pd.Index(np.concatenate([t.keys for t in tables])), np.concatenate([t.values for t in tables]))


def _looked_up(rows: DataFrame, table: DataFrame, key: str, frequent: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` joined with ``table`` by ``key``, moving only those whose key is not ``frequent``.

    The moved rows are stored, since the result is read more than once. They are
    also returned alone, to be discarded after use.
    """
    few = F.broadcast(table.where(frequent))
    moved = _compact(rows.join(few.select(key), key, "left_anti").join(table.where(~frequent), key), "looked-up")
    return rows.join(few, key).unionByName(moved), moved


def _sums(words: Broadcast, pairs: Broadcast):
    """Per document the number of tokens and what the frequent words and pairs add."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                h, w, counts = _tokens(texts)
                owner = np.repeat(np.arange(len(texts)), counts)
                add = lambda owners, values: np.bincount(owners, values, len(texts)).astype(float)
                held, at = words.value.find(w)
                owners = owner[held]
                base, score = (add(owners, words.value.values[at, k]) for k in (0, 1))
                known = np.bincount(owners, minlength=len(texts))
                held, at = pairs.value.find(_pair_key(h, w))
                score += add(owner[held], pairs.value.values[at, 0])
                yield pa.record_batch([part.column("row"), *map(pa.array, (counts, known, base, score))], names=["row", *SUMS])

    return sums


def _others(frequent: Broadcast, width: int, part: int = 0):
    """(key, row): each word, or pair of one part, of the documents that is not frequent."""

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, texts in text_slices(batch, "text"):
                h, w, counts = _tokens(texts)
                rows = np.repeat(docs.column("row").to_numpy(), counts)
                if width == 2:
                    here = _in_part(h, part)
                    h, w, rows = h[here], w[here], rows[here]
                keys = w if width == 1 else _pair_key(h, w)
                rare = ~frequent.value.find(keys)[0]
                yield pa.record_batch([pa.array(keys[rare].view(np.int64)), pa.array(rows[rare])], names=["key", "row"])

    return others


def _kept_share(counts: DataFrame) -> Column:
    """The Good-Turing share that a count ``c`` keeps: (c + 1) n[c + 1] / (c n[c]).

    Counts that few types have can give shares outside (0, 1); those keep
    c / (c + 1).
    """
    seen = {r.c: r.types for r in counts.where(F.col("c") <= DISCOUNTED + 1).groupBy("c").agg(F.count("*").alias("types")).collect()}
    kept = F.lit(1.0)
    for c in range(1, DISCOUNTED + 1):
        share = (c + 1) * seen.get(c + 1, 0) / (c * seen[c]) if c in seen else 0
        kept = F.when(F.col("c") == c, share if 0 < share < 1 else c / (c + 1)).otherwise(kept)
    return kept


def _backoff(shares: DataFrame, kept: Column, unknown: float) -> DataFrame:
    """(h, h_c, weight): the count of each history and log10 of its backoff weight.

    What the discounts of its pairs give up is what unseen words share. Where no pair
    gives up anything, one more occurrence of the history is assumed, after which
    an unseen word comes.
    """
    spare = F.sum((1 - kept) * F.col("c"))
    full = F.min("c") > DISCOUNTED
    h_c = F.sum("c") + F.when(full, 1).otherwise(0)
    # Words that do not follow have at least the share of the unknown one.
    others = F.greatest(1 - F.sum("p"), F.lit(unknown))
    return shares.groupBy("h").agg(h_c.alias("h_c"), F.log10(F.when(full, 1.0).otherwise(spare) / h_c / others).alias("weight"))


def score_texts(docs: DataFrame, training: Column, frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text, ...)``.

    The model learns from the rows where ``training`` holds. A token is a word
    (A-Z as a-z) or the end of a text; a null text is only its end. Returns one
    row per input row: doc_id, training, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (of single words with half a count added
    to each) and score. Without training rows every token is the unknown word,
    of probability one. Up to ``frequent`` words and pairs are held by every task,
    which changes no result. Other columns are ignored.
    """
    spark = docs.sparkSession
    # The texts are read several times; a number made in each read could differ.
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), F.monotonically_increasing_id().alias("row"))
    docs = _compact(docs, "numbered-texts")
    counts = _compact(_counted(1)(docs.where("training")).groupBy("w").agg(F.sum("n").alias("c")), "word-counts")
    total, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    # Half a count is set aside, so that an unknown word is always possible.
    p = _kept_share(counts) * F.col("c") / (total + 0.5)
    words = _compact(counts.withColumn("p", p), "word-shares")
    discard(counts)
    unknown = 1 - (words.agg(F.sum("p")).first()[0] or 0.0)

    counted = [_compact(_counted(2, part)(docs.where("training")).groupBy("h", "w").agg(F.sum("n").alias("c")), "pair-counts") for part in range(PARTS)]
    kept = _kept_share(reduce(DataFrame.unionByName, counted))
    send = spark.sparkContext.broadcast
    texts = docs.select("row", "text")
    least = _least_count(words, frequent // PARTS)
    shared = words.select("w", "p", (F.col("c") >= least).alias("often"))
    weights, held, added = [], [], []
    for part, pairs in enumerate(counted):
        shares, moved = _looked_up(pairs, shared, "w", F.col("often"))
        weights.append(_compact(_backoff(shares, kept, unknown), "backoff-weights"))
        # The count of a history can be one more than that of its word.
        gains, moved_again = _looked_up(shares.drop("often"), weights[-1], "h", F.col("h_c") > least)
        gain = F.log10(kept * F.col("c") / F.col("h_c")) - F.log10("p") - F.col("weight")
        gains = gains.select(_pair_column().alias("key"), "c", gain.alias("gain"))
        held.append(_held(gains.where(F.col("c") >= _least_count(pairs, frequent // PARTS)), ["gain"]))
        rare = texts.mapInArrow(_others(send(held[-1]), 2, part), "key long, row long").join(gains.select("key", "gain"), "key")
        added.append(_compact(rare.groupBy("row").agg(F.sum("gain").alias("score")), "score-parts"))
        discard(pairs, moved, moved_again)
    weights = reduce(DataFrame.unionByName, weights)
    weight = F.coalesce("weight", F.lit(0.0))
    base = lambda c: F.log10((c + 0.5) / (total + 0.5 * (types + 1)))
    model = words.join(weights, words.w == weights.h, "left")
    model = _compact(model.select(F.col("w").alias("key"), "c", base(F.col("c")).alias("base"), (F.log10("p") + weight).alias("single")), "word-model")
    discard(words)

    top_words, top_pairs = send(_held(model.where(F.col("c") >= _least_count(model, frequent)), ["base", "single"])), send(_together(held))
    zero = F.lit(0).cast("long")
    parts = texts.mapInArrow(_sums(top_words, top_pairs), "row long, n_tokens long, n_known long, base_score double, score double")
    word = texts.mapInArrow(_others(top_words, 1), "key long, row long").join(model, "key", "left")
    word = word.select(
        "row",
        zero.alias("n_tokens"),
        F.when(F.col("c") > 0, 1).otherwise(0).alias("n_known"),
        F.coalesce("base", base(F.lit(0))).alias("base_score"),
        F.coalesce("single", F.lit(float(np.log10(unknown)))).alias("score"),
    )
    total_of = lambda df: df.groupBy("row").agg(*(F.sum(c).alias(c) for c in SUMS))
    pair = [df.select("row", zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"), "score") for df in added]
    sums = total_of(reduce(DataFrame.unionByName, [parts, _compact(total_of(word), "score-parts"), *pair]))
    first = weights.where(F.col("h") == int(START)).first()
    started = F.col("score") + (first.weight if first else 0.0)
    return docs.select("row", "doc_id", "training").join(sums, "row").select("doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", started.alias("score"))
