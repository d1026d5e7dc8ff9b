import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm.katz import _looked_up, score_texts
from tests.conftest import data_dir
from tests.llm.conftest import words


class Plain:
    """The same model in dictionaries, evaluated token by token."""

    def __init__(self, texts):
        self.one, self.two = Counter(), Counter()
        for t in texts:
            tokens = [*words(t), None]
            self.one.update(tokens)
            self.two.update(zip([0, *tokens], tokens))
        self.n = sum(self.one.values())
        one, two = self.kept(self.one), self.kept(self.two)
        self.p = {w: one(c) * c / (self.n + 0.5) for w, c in self.one.items()}
        self.unknown = 1 - sum(self.p.values())
        self.after = {k: two(c) * c / self.one[k[0] if k[0] != 0 else None] for k, c in self.two.items()}
        least = defaultdict(lambda: math.inf)
        for (h, _), c in self.two.items():
            least[h] = min(least[h], c)
        for h, w in self.after:
            if least[h] > 5:
                n = self.one[h if h != 0 else None]
                self.after[h, w] *= n / (n + 1)
        self.left, seen = defaultdict(lambda: 1.0), defaultdict(float)
        for (h, w), p in self.after.items():
            self.left[h] -= p
            seen[h] += self.p[w]
        self.weight = {h: left / (1 - seen[h]) for h, left in self.left.items()}

    @staticmethod
    def kept(counts):
        types = Counter(counts.values())

        def share(c):
            s = (c + 1) * types[c + 1] / (c * types[c])
            return 1 if c > 5 else s if 0 < s < 1 else c / (c + 1)

        return share

    def of(self, w, h):
        return self.after.get((h, w)) or self.weight.get(h, 1.0) * self.p.get(w, self.unknown)

    def score(self, text):
        tokens = [*words(text), None]
        base = sum(math.log10((self.one[w] + 0.5) / (self.n + 0.5 * (len(self.one) + 1))) for w in tokens)
        return len(tokens), sum(w in self.one for w in tokens), self.n, base, sum(math.log10(self.of(w, h)) for h, w in zip([0, *tokens], tokens))


def test_scores_match_the_recursion(spark, odd_docs):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    for docs in (table, odd_docs):
        rows = docs.select("doc_id", "text").collect()
        plain = Plain([r.text for r in rows if r.doc_id is not None and r.doc_id % 3])
        want = [(r.doc_id, *plain.score(r.text)) for r in rows]
        order = lambda r: (str(r[0]), r[1], r[5])
        for frequent in (0, 50, 1 << 19):
            got = score_texts(docs, F.col("doc_id") % 3 > 0, frequent).drop("training").collect()
            for a, b in zip(sorted(map(tuple, got), key=order), sorted(want, key=order), strict=True):
                assert a[0] == b[0] and a[1:] == pytest.approx(b[1:], rel=1e-6)


def test_probabilities_after_a_word_sum_to_one():
    plain = Plain(["a b a b c", "a b b c a", "b a b a c d", "a b"] * 2 + ["x y"] * 7)
    for h in (0, "a", "b", "c", "d", "x", "y", "other"):
        assert sum(plain.of(w, h) for w in [*plain.one, "unknown"]) == pytest.approx(1)


def test_scores_without_training_rows(spark, odd_docs):
    assert {r.score for r in score_texts(odd_docs, F.lit(False)).collect()} == {0.0}
    assert score_texts(odd_docs.limit(0), F.lit(True)).count() == 0


def test_scores_stay_with_their_texts_when_files_are_packed_anew(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/docs"
    for a, b in ((0, 50), (50, 53), (53, 90)):
        spark.createDataFrame([(i, "word " * i) for i in range(a, b)], "doc_id long, text string").coalesce(1).write.mode("append").parquet(path)
    packing = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(packing)
    spark.conf.set(packing, "1k")
    try:
        scored = score_texts(spark.read.parquet(path), F.lit(True), 0)
        spark.conf.set(packing, "1g")
        got = {r.doc_id: (r.n_tokens, r.n_known) for r in scored.collect()}
    finally:
        spark.conf.set(packing, before)
    assert got == {i: (i + 1, i + 1) for i in range(90)}


def test_only_pairs_of_rare_words_are_moved(spark):
    pairs = spark.range(1000).select(F.when(F.col("id") < 3, F.col("id")).otherwise(9).alias("w"), F.col("id").alias("h"))
    table = spark.createDataFrame([(0, 0.1, False), (1, 0.2, False), (9, 0.7, True)], "w long, p double, often boolean")
    found, moved = _looked_up(pairs, table, "w", F.col("often"))
    assert {(r.w, r.h) for r in moved.collect()} == {(0, 0), (1, 1)}
    assert sorted(found.collect()) == sorted(pairs.join(table, "w").collect())
