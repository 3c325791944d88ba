import re

import numpy as np
import pyarrow as pa

from funnelkit.llm.words import ngrams, same_text, slices, words_of

def twins(size=1024):
    """Two words, the Thue-Morse sequence and its inverse, that have the same polynomial hash modulo 2**64."""
    bits = [bin(i).count("1") % 2 for i in range(size)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


TEXTS = ["One two  ONE", "", "one", " \t\n", "é x two", "two\x0btwo\x1cthree", "a" * 3000 + " b"]


def test_words_equal_split():
    for part in (pa.array(TEXTS), pa.array(["skip me", *TEXTS]).slice(1), pa.array(TEXTS, pa.large_string())):
        words = words_of(part)
        expected = [re.findall("[^ \t-\r]+", t) for t in TEXTS]
        found = [bytes(words.data[s:e]).decode() for s, e in zip(words.starts, words.ends)]
        assert found == sum(expected, []) and list(np.diff(words.offsets)) == list(map(len, expected))
        names = {}
        assert all(names.setdefault(w, h) == h for w, h in zip(found, words.hashes)) and len(set(names.values())) == len(names)


def test_case_and_windows():
    words = words_of(pa.array(["One ONE one Été été"]), fold_case=True)
    assert len(set(words.hashes[:3])) == 1 and words.hashes[3] != words.hashes[4]
    words = words_of(pa.array(["a b c", "a b", "a b c d"]))
    starts = same_text(words.offsets, 3)
    assert list(starts) == [0, 5, 6]
    grams = ngrams(words.hashes, 3)[starts]
    assert grams[0] == grams[1] != grams[2]


def test_slices_cover_all_texts():
    texts = pa.array(["abc"] * 10 + ["x" * 100] + [""] * 3)
    assert sum((list(range(a, b)) for a, b in slices(texts, 7)), []) == list(range(14))


def test_long_words_that_polynomials_confuse():
    one, other = twins()
    words = words_of(pa.array([f"{one} {other} {one.upper()}"]), fold_case=True)
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]
