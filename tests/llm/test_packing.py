import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import packing
from quayside.llm.packing import OpenWindows, Piece, best_fit, pack_documents
from tests.conftest import data_dir

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def expected_ids(texts):
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    return [[*e.ids, 0] for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("pool", [1 << 22, 3000])
def test_every_token_lies_in_one_sequence(spark, odd_docs, monkeypatch, pool):
    monkeypatch.setattr(packing, "POOL", pool)
    table = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    for docs in (table.select("doc_id", "text"), odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(2)):
        texts = dict(map(tuple, docs.select("doc_id", "text").collect()))
        want = dict(zip(texts, expected_ids(texts.values())))
        documents, sequences = defaultdict(list), defaultdict(list)
        for r in pack_documents(docs, RANKS).collect():
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert len(ids) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
            documents[r.doc_id].append((r.start, ids))
            sequences[r.sequence_id].append((r.offset, r.length))
        for doc_id, pieces in documents.items():
            ids = []
            for start, piece in sorted(pieces):
                assert start == len(ids)
                ids += piece
            assert ids == want.pop(doc_id)
        assert not want
        lengths = []
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            lengths.append(end)
        assert max(lengths) <= 1024
        assert all(n > 1015 or n & (n - 1) == 0 for n in lengths)


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(3)
    lengths = sorted(rng.integers(1, 101, 400).tolist(), reverse=True)
    unused = []
    for n in lengths:
        fits = [u for u in unused if u >= n]
        if fits:
            unused.remove(min(fits))
        unused.append((min(fits) if fits else 100) - n)
    found = list(best_fit([Piece(i, n, 0, np.zeros(n)) for i, n in enumerate(lengths)], 100))
    assert sorted(u for _, u in found) == sorted(unused)
    assert all(sum(len(p.ids) for p in own) == 100 - u for own, u in found)


def test_open_windows_of_one_size():
    windows = OpenWindows(8)
    assert windows.take(1) is None
    windows.put(["a"], 8)
    windows.put(["b"], 3)
    assert [windows.take(n) for n in (3, 3, 0)] == [(["b"], 3), (["a"], 8), None]


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, None)], "doc_id long, text string").coalesce(1)
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in pack_documents(docs, RANKS).collect()) == [(0, 2), (1, 1), (1, 2)]
    assert pack_documents(docs.where(F.lit(False)), RANKS).count() == 0
