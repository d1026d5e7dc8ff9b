import numpy as np

from quayside.llm.words import _BASE, hash_words, mix


def test_hashes_are_polynomials_of_whole_words():
    # Made-up texts: words across blocks, one longer than a block, odd bytes, none.
    texts = [b"One two\x0b\x00 \xff\xc3\xa9", None, b"", b" \t", b"ab c " * 9000, b"X" * 70_000 + b" end"]
    hashes, first = hash_words(texts)
    for i, text in enumerate(texts):
        want = []
        for word in (text or b"").replace(b"\x0b", b" ").lower().split():
            value = 0
            for byte in reversed(word):
                value = (value * _BASE + byte + 1) % 2**64
            want.append(value)
        assert hashes[first[i] : first[i + 1]].tolist() == mix(np.array(want, np.uint64)).tolist()
