import random
import re

import numpy as np
import pyarrow as pa

from funnelkit.llm import substring_dedup
from funnelkit.llm.arrays import write_arrays
from funnelkit.llm.substring_dedup import recompress, remove_repeats
from funnelkit.llm.words import ngrams, words_of
from tests.llm.test_words import twins


def by_hand(docs, size):
    split = {i: re.findall("[^ \t-\r]+", t or "") for i, t in docs}
    first, result = {}, {}
    for doc in sorted(split):
        words, gone = split[doc], set()
        for start in range(len(words) - size + 1):
            if first.setdefault(tuple(words[start : start + size]), (doc, start)) != (doc, start):
                gone |= set(range(start, start + size))
        result[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def run(spark, docs, size):
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), size).collect()
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_equals_plain_version(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["the", "of"] * 60 + ["é"]
    source = [rng.choice(words) for _ in range(3000)]
    docs = []
    for i in range(300):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            at, n = rng.randrange(2900), rng.randrange(3, 60)
            parts += source[at : at + n] if rng.random() < 0.5 else [rng.choice(words) for _ in range(n)]
        docs.append((i, rng.choice((" ", "\n", "  ")).join(parts)))
    docs += [(1000, None), (1001, ""), (1002, "a " * 500), (1003, "b a a " * 100), (1004, docs[3][1]), (-5, docs[7][1])]
    docs += [(2000, " ".join(source * 20))]
    for size in (20, 7):
        assert run(spark, docs, size) == by_hand(docs, size)


def test_symbols_within_a_window_recur_with_it():
    rng = random.Random(1)
    for _ in range(300):
        passage = [rng.choice("aabcd") * rng.randrange(1, 3) for _ in range(20)]
        found = []
        for _ in range(2):
            head, tail = ([rng.choice("abcd") for _ in range(rng.randrange(6))] for _ in range(2))
            name, low, high = recompress(words_of(pa.array([" ".join(head + passage + tail)])))
            inside = (low >= len(head)) & (high <= len(head) + 20)
            found.append({(int(n), int(a) - len(head)) for n, a in zip(name[inside], low[inside])})
        assert found[0] == found[1]


def test_empty_and_missing_ids(spark):
    assert run(spark, [], 20) == {}
    text = " ".join(map(str, range(25)))
    df = spark.createDataFrame([(None, text), (None, text), (4, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(df).collect()] == [0, 0, 0]


def test_a_repeat_has_both_hashes_equal(spark, monkeypatch):
    text = " ".join(map(str, range(20)))
    key, second = (int(ngrams(words_of(pa.array([text])).hashes, 20, seed).view(np.int64)[0]) for seed in (0, 1))
    for other, removed in ((second, 20), (second + 1, 0)):
        row = spark.createDataFrame([(key, 1, 0, other)], "key long, doc long, word long, second long")
        known, _ = write_arrays(row, {"doc": "i8", "word": "i4", "second": "i8"}, "windows", first=True)
        monkeypatch.setattr(substring_dedup, "repeated_windows", lambda *_, known=known: known)
        assert run(spark, [(2, text)], 20)[2][1] == removed


def test_passages_that_differ_in_a_long_word(spark):
    passage = [f"w{i}" for i in range(19)]
    docs = [(i, " ".join([*passage[:9], word, *passage[9:]])) for i, word in enumerate(twins())]
    assert run(spark, docs, 20) == by_hand(docs, 20) == {i: (20, 0, text) for i, text in docs}
