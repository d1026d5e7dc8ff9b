from collections import defaultdict

import pytest

from quayside.llm.mixing import mix_sources, source_targets
from tests.conftest import data_dir
from tests.llm.conftest import words


def filled(sizes, weights, share, most):
    """Targets by handing out what is over until no source is above its limit."""
    total, names = share * sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        level = left / max(1e-9, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: float(most * sizes[s]) if s in full else weight[s] * level for s in names}
        full |= over


def test_targets_match_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 40, None: 300, "é": 5000, "d": 0}, {"x": 7}, {"a": 50, "b": 50, "c": 50}):
        rows = source_targets(spark.createDataFrame([*sizes.items()], "source string, source_size long"), (3, 1, 2), 1.5, 2).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(filled(sizes, (3, 1, 2), 1.5, 2))


def test_mix_comes_near_its_targets(spark, odd_docs):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    for docs in (table, odd_docs):
        given = {(r.doc_id, len(words(r.text))): r.source for r in docs.collect()}
        got = mix_sources(docs).collect()
        assert len(got) == docs.count()
        taken, longest, target = defaultdict(int), defaultdict(int), {}
        for r in got:
            source = given[r.doc_id, r.size]
            assert 0 <= r.taken == r.copies * r.size <= 2 * r.size
            taken[source] += r.taken
            longest[source] = max(longest[source], r.size)
            target[source] = r.target
        assert all(abs(taken[s] - target[s]) <= longest[s] for s in target)
        assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert mix_sources(odd_docs.limit(0)).count() == 0
