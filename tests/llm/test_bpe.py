import hashlib
import os
import random

import pytest
import tiktoken

from quayside.llm.bpe import SPLIT, Codec, read_ranks, token_digests
from tests.conftest import data_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(FILE), special_tokens={})


def test_texts_encode_as_the_library_does(library):
    codec, rng = Codec(read_ranks(FILE)), random.Random(2)
    signs = [*"aeionst ATZ059 '.,!-\n\t\r\x0b\x1c\x85\xa0　éßñ中文🙂́", "'s", "'ll", "  ", "\n\n", " the", "ing"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["", " ", "a", "ab" * 20_000, "".join(map(chr, range(0x3100))), "don't stop\nnow  then \n"]
    for text in texts:
        assert codec.encode(text) == library.encode_ordinary(text), text[:80]
        assert codec.decode(codec.encode(text)).decode() == text


def test_digests_of_tables(spark, odd_docs, library):
    for docs in (spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), odd_docs, odd_docs.limit(0)):
        want = []
        for r in docs.collect():
            ids = library.encode_ordinary(r.text or "")
            want.append((str(r.doc_id), len(ids), *(hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), (r.text or "").encode()))))
        assert sorted((str(r[0]), *r[1:]) for r in token_digests(docs, FILE).collect()) == sorted(want)
