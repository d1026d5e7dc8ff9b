"""Exact nearest vectors by inner product, in three phases with one cutoff.

The components of all vectors are dealt into slices, each of which ranks by its
own part of the score. First every slice reports its best candidates per query.
The k-th highest score among them, dealt evenly to the slices, is a safe cutoff:
a candidate below it in every slice cannot be among the best. Only those that
reach it in some slice are then scored in full, and only those whose score
reaches the k-th highest leave the task.

Every task holds the queries, in batches of bounded size, and reads its share of the
candidates, so what is shuffled does not grow with the number of pairs. Equal vectors
are scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.stored import stored

SLICES = 2
#: Most queries, and most candidates, that are multiplied at once.
BLOCK = 2048
#: Most components of queries that every task holds at once.
HELD = 1 << 22
SCALE = 256


def _integers(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): one vector of whole numbers per id; broken vectors are left out."""
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(usable).select("vec_id", whole.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def _blocks(table: pa.Table | pa.RecordBatch, key: str) -> Iterator[tuple[np.ndarray, list[np.ndarray], pa.Table | pa.RecordBatch]]:
    """Vectors of one length: their ids, the matrix of each slice, and their rows."""
    lengths = pc.list_value_length(table["v"])
    for length in pc.unique(lengths).to_pylist():
        alike = table.filter(pc.equal(lengths, length))
        for start in range(0, alike.num_rows, BLOCK):
            rows = alike.slice(start, BLOCK)
            numbers = pc.list_flatten(rows["v"]).to_numpy().astype(float)
            # Products of such small whole numbers add up exactly in single precision.
            small = np.abs(numbers).max() ** 2 * length < 1 << 24
            matrix = numbers.astype(np.float32 if small else float).reshape(-1, length)
            yield rows[key].to_numpy(), np.array_split(matrix, SLICES, axis=1), rows


def _meetings(batches: Iterator[pa.RecordBatch], queries: Broadcast) -> Iterator[tuple]:
    """Every block of candidates with each block of queries of the same length."""
    asked = [(n, q, parts, rows) for n, (q, parts, rows) in enumerate(_blocks(queries.value, "q"))]
    for batch in batches:
        for c, c_parts, _ in _blocks(batch, "c"):
            for n, q, q_parts, rows in asked:
                if sum(p.shape[1] for p in q_parts) == sum(p.shape[1] for p in c_parts):
                    yield n, q, c, [a @ b.T for a, b in zip(q_parts, c_parts)], rows


def _best_lists(queries: Broadcast, k: int):
    """The k best candidates of each query in each slice, among those of a task."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = {}
        for n, q, c, parts, _ in _meetings(batches, queries):
            for s, part in enumerate(parts):
                ids = np.broadcast_to(c, part.shape)
                if (n, s) in lists:
                    _, known, reached = lists[n, s]
                    top = _highest(part, k)
                    ids = np.hstack([known, np.take_along_axis(ids, top, 1)])
                    part = np.hstack([reached, np.take_along_axis(part, top, 1)])
                top = _highest(part, k)
                lists[n, s] = q, np.take_along_axis(ids, top, 1), np.take_along_axis(part, top, 1)
        for (_, s), (q, ids, part) in lists.items():
            columns = np.repeat(q, ids.shape[1]), np.full(ids.size, s), ids.ravel(), part.ravel().astype(float)
            yield pa.record_batch([*map(pa.array, columns)], names=["q", "slice", "c", "part"])

    return best


def _highest(part: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest values of each row."""
    width = part.shape[1]
    return np.argpartition(part, width - k, axis=1)[:, width - k :] if k < width else np.broadcast_to(np.arange(width), part.shape)


def _reaching(queries: Broadcast):
    """The candidates whose score is at least what their query has ``reached``."""

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, q, c, parts, rows in _meetings(batches, queries):
            reached = rows["reached"].to_numpy()
            cutoff = reached[:, None] / SLICES
            i, j = np.nonzero(reduce(np.logical_or, (part >= cutoff for part in parts)))
            enough = sum(part[i, j] for part in parts) >= reached[i]
            yield pa.record_batch([pa.array(q[i[enough]]), pa.array(c[j[enough]])], names=["q", "c"])

    return reaching


def _ranked(rows: DataFrame, k: int, by: list[str], *order) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)


def _best(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best of ``candidates(c, ids, v)`` for each of ``queries(q, v)``, few enough for every task to hold."""
    send = queries.sparkSession.sparkContext.broadcast
    vectors = candidates.select("c", "v")

    def scored(pairs: DataFrame) -> DataFrame:
        """The full scores of ``pairs(q, c)``."""
        score = F.aggregate(F.zip_with("q_v", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
        both = pairs.join(queries.withColumnRenamed("v", "q_v"), "q").join(candidates, "c")
        return both.select("q", "c", "ids", score.alias("score"))

    lists = vectors.mapInArrow(_best_lists(send(queries.toArrow()), k), "q long, slice long, c long, part double")
    listed = _ranked(lists, k, ["q", "slice"], F.desc("part")).select("q", "c").distinct()
    # With fewer candidates than wanted there is no cutoff.
    kth = F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).cast("double")
    reached = _ranked(scored(listed), k, ["q"], F.desc("score")).groupBy("q").agg(kth.alias("reached"))
    bounded = queries.join(reached, "q").toArrow()
    return _ranked(scored(vectors.mapInArrow(_reaching(send(bounded)), "q long, c long")), k, ["q"], F.desc("score"), "c")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors.

    Both tables are (vec_id, embedding, ...); components become
    floor(256 * x). Returns query_id, rank (from 1; ties go to the smaller
    vec_id), vec_id and score, fewer than ``k`` rows where there are fewer other
    vectors. Vectors that are null or empty, or hold a null or non-finite
    component, take no part; only vectors of one length are compared. Rows that
    repeat a vec_id count once, with the smallest vector. Other columns are
    ignored.
    """
    most = k + 1  # a query meets itself
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id")) <= most
    same = _integers(vectors).withColumn("first", first).where("first").groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    candidates = stored(same.select(F.col("ids")[0].alias("c"), "ids", "v"), "vectors")
    asked = stored(_integers(queries).withColumn("q", F.min("vec_id").over(Window.partitionBy("v"))), "queries")
    unique = asked.where("vec_id = q").select("q", "v")

    components = unique.agg(F.sum(F.size("v"))).first()[0] or 0
    batches = 1 + components // HELD
    batch = F.pmod(F.xxhash64("q"), F.lit(batches))
    best = reduce(DataFrame.unionByName, [stored(_best(candidates, unique.where(batch == n), most), "best") for n in range(batches)])
    found = asked.select(F.col("vec_id").alias("query_id"), "q").join(best, "q").select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
