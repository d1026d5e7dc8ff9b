import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from quayside.llm.components import connected_components
from quayside.llm.exact import exact_duplicates
from quayside.llm.minhash import _links_between, least_matches, near_duplicates
from quayside.llm.words import hash_words
from tests.conftest import data_dir
from tests.llm.conftest import BREAKS, words


def documents(spark, scale="sf0.001"):
    return spark.read.parquet(f"{data_dir(scale)}/documents.parquet")


def brute_near(docs, percent=85):
    """Component of each document by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in docs:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def edited(rng, base, share):
    return [w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in base]


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark)
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs).collect()}
    assert got == brute_near([(r.doc_id, r.text) for r in docs.collect()])


def test_near_duplicates_in_large_and_drifting_groups(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = [edited(rng, base, 0.015) for _ in range(60)]
    texts += [base + [f"t{k}x{j}" for j in range(25)] for k in range(10)]
    drift = [f"d{j}" for j in range(200)]
    for k in range(15):
        drift = drift[6:] + [f"d{200 + 6 * k + j}" for j in range(6)]
        texts.append(drift)
    texts += [base[:120] + [f"own{k}y{j}" for j in range(80)] for k in range(30)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_near(rows)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert (by_id[1].n_shingles, by_id[1].component_id, by_id[1].kept) == (0, 1, True)
    assert by_id[4].component_id == 3 and by_id[6].component_id == 5
    assert sorted(r.component_id is None for r in got if r.doc_id is None) == [False, True]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 450), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(201)} | {400: 400, 450: 400, 500: 400}


def test_word_hashes_follow_words():
    texts = ["One two  ONE", None, "", " two\x0bthree\xa0x ", "é É", "x" * 5_000_000 + " one"]
    hashes, first = hash_words([t.encode() if t is not None else None for t in texts])
    seen = [w for t in texts for w in words(t)]
    assert first.tolist() == np.cumsum([0, *(len(words(t)) for t in texts)]).tolist()
    assert len({*zip(seen, hashes.tolist())}) == len({*seen}) == len({*hashes.tolist()})


def check_exact(docs, got):
    plain = lambda t: re.sub(BREAKS, " ", t or "")
    size = Counter(plain(r.text) for r in docs)
    first = {}
    for r in docs:
        if r.doc_id is not None:
            first[plain(r.text)] = min(r.doc_id, first.get(plain(r.text), r.doc_id))
    want = Counter((r.doc_id, first.get(plain(r.text)), size[plain(r.text)], hashlib.sha256(plain(r.text).encode()).hexdigest()) for r in docs)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(size) == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)


def test_exact_duplicates_match_grouping(spark, odd_docs):
    copies = spark.range(3000).selectExpr("id + 10000 as doc_id", "if(id % 3 = 0, 'same  text', concat('text ', id % 700)) as text")
    for docs in (documents(spark, "odd"), odd_docs, copies, odd_docs.limit(0)):
        check_exact(docs.select("doc_id", "text").collect(), exact_duplicates(docs).collect())


def test_needed_matches_follow_the_threshold():
    assert [least_matches(p) for p in (1, 80, 85, 100)] == [1, 36, 40, 64]


def test_comparing_many_short_sets_takes_little_memory():
    sets = [np.arange(i, i + 10) for i in range(2000)]
    tracemalloc.start()
    links = _links_between(sets, sets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links.sum() == 2000 + 2 * 1999 and peak < 150_000_000
