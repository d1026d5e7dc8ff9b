import re
from collections import Counter, defaultdict

from quayside.llm import phrases
from quayside.llm.phrases import collocations, frequent_phrases
from tests.conftest import data_dir


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            own = counts[lang or "und"]
            own[()] += len(words)
            for size in (1, 2, 3):
                own.update(zip(*(words[k:] for k in range(size))))
    return counts


def plain_collocations(rows, least, most):
    found = []
    for lang, counts in plain_counts(rows).items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in (q[:2], q[1:]) for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, p.decode(), -a, left, right, counts[()], -score))
    return sorted(found)


def test_same_as_plain_counting(spark, odd_docs):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    odd = odd_docs.withColumnRenamed("source", "lang")
    for docs, least, most in ((table, 10, 2000), (table, 4, 50), (odd, 2, 10)):
        rows = [tuple(r) for r in docs.select("lang", "text").collect()]
        assert sorted(map(tuple, collocations(docs, least=least, most=most).collect())) == plain_collocations(rows, least, most)


def test_what_the_sample_misses_is_counted_later(spark, monkeypatch):
    rows = [("en", "new york city is new york city, so new york")] * 6 + [(None, "a b c. a b c")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = sorted((lang, " ".join(p), len(p), n) for lang, c in plain_counts(rows).items() for p, n in c.items() if n >= 6 or not p)
    for proposed in (1, 1_000_000):  # the second proposes nothing
        monkeypatch.setattr(phrases, "PROPOSED", proposed)
        assert sorted(map(tuple, frequent_phrases(docs, 6).collect())) == want


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    a, left, right = 4_000_000_007, 4_000_000_009, 5_000_000_029
    counts = [("en", "", 0, 10**12), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, size int, n long"))
    assert [r.score for r in collocations(None).collect()] == [10**6 * a * a // (left * right)]
