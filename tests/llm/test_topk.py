import math

import numpy as np
import pyarrow as pa

from quayside.llm import topk
from quayside.llm.topk import nearest_vectors
from tests.conftest import data_dir


def brute(rows, asked, k=5):
    whole = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = min(whole.get(i, (math.inf,)), tuple(math.floor(256 * x) for x in v))
    out = set()
    for q in asked & whole.keys():
        scored = sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


def test_nearest_match_all_scores(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    assert {tuple(r) for r in got} == brute(rows, {i for i, _ in rows if i % 50 == 0})


def test_nearest_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 5) / 4]) for i in range(60)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5, 0.5]) for i in range(60, 100)] + [rows[0], rows[1]]
    rows += [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0]), (203, [math.nan] * 5), (204, [math.inf] * 5), (None, [1.0] * 5), (205, [1.0, 2.0]), (206, [1.0, -2.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, part string, q long")
    got = nearest_vectors(table, table.where("vec_id % 7 = 0 or vec_id > 90"))
    assert {tuple(r) for r in got.collect()} == brute(rows, {i for i, _ in rows if i is not None and (i % 7 == 0 or i > 90)})
    assert nearest_vectors(table.limit(0), table).count() == nearest_vectors(table, table.limit(0)).count() == 0


def test_only_the_best_pairs_leave_a_task(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-200, 200, (5000, 8))
    scores = vectors[:50] @ vectors.T
    reached = np.sort(scores, axis=1)[:, -6]
    asked = pa.table({"q": range(50), "v": [*vectors[:50]], "reached": reached.astype(float)})
    batches = pa.table({"c": range(5000), "v": [*vectors]}).to_batches(max_chunksize=3000)
    found = pa.Table.from_batches(topk._reaching(spark.sparkContext.broadcast(asked))(iter(batches)))
    assert {*zip(*found.to_pydict().values())} == {*zip(*map(np.ndarray.tolist, np.nonzero(scores >= reached[:, None])))}
    lists = pa.Table.from_batches(topk._best_lists(spark.sparkContext.broadcast(asked), 6)(iter(batches)))
    assert lists.num_rows == 50 * topk.SLICES * 6


def test_queries_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(topk, "HELD", 100)
    monkeypatch.setattr(topk, "BLOCK", 16)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.random.default_rng(6).integers(-9, 9, (90, 4)) / 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(table, table.where("vec_id % 2 = 0")).collect()
    assert {tuple(r) for r in got} == brute(rows, {i for i, _ in rows if i % 2 == 0})
