import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.boosting import fit_isotonic, fit_trees
from quayside.llm.labelled import held_out, training_sample
from quayside.llm.quality import score_quality, train_quality
from quayside.llm.toxicity import plain_word, score_toxicity, train_toxicity
from tests.conftest import data_dir


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    trees = fit_trees(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert fit_trees(x[:0], y[:0]).probability(x[:3]).tolist() == [0.5] * 3


def test_isotonic_rises_and_keeps_the_mean():
    rng = np.random.default_rng(1)
    score = rng.integers(0, 50, 2000) / 50
    y = (rng.random(2000) < score**2).astype(float)
    fitted = np.interp(np.sort(score), *fit_isotonic(score, y))
    assert (np.diff(fitted) >= 0).all() and fitted.mean() == pytest.approx(y.mean())


@pytest.mark.parametrize("label, train, score, least", [("quality", train_quality, score_quality, 0.97), ("toxic", train_toxicity, score_toxicity, 0.95)])
def test_held_out_accuracy(spark, odd_docs, label, train, score, least):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    model = train(training_sample(docs, labels, label, 4, 2))
    tested = score(docs.join(labels, "doc_id").where(held_out(F.col("doc_id"), 4, 2)), model)
    assert tested.agg(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0] > least
    odd = score(odd_docs.withColumn("score", F.lit("old")), model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    empty = train(training_sample(docs.limit(0), labels, label, 4, 2))
    assert score(odd_docs, empty).count() == odd_docs.count()


def test_words_without_the_signs_around_them():
    for word in ("Word", "__a-b__", "(don't!)", "--", "", "_", "é9.", "a" + "-" * 1_000_000 + "b"):
        inner = [i for i, c in enumerate(word) if c.isalnum()]
        assert plain_word(word) == (word[inner[0] : inner[-1] + 1].lower() if inner else "")
