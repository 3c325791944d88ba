import math
import random
from collections import Counter

import numpy as np
import pytest

from funnelkit.llm.language_model import discounts, score_texts, train
from tests.llm.test_words import twins


def by_hand(training, text):
    """The same model from dictionaries."""
    split = lambda t: [w.lower() for w in (t or "").split()] + ["</s>"]
    single, pairs = Counter(), Counter()
    for t in training:
        single.update(split(t))
        pairs.update(zip(["</s>"] + split(t), split(t)))
    before, followed = Counter(b for _, b in pairs), len(pairs)
    total = Counter()
    for (a, _), n in pairs.items():
        total[a] += n
    of = lambda counter: [sum(n == k for n in counter.values()) for k in (1, 2, 3, 4)]
    d1, d2 = discounts(of(before)), discounts(of(pairs))
    spare = sum(d1[min(n, 3)] for n in before.values()) / followed
    word = lambda w: max(before[w] - d1[min(before[w], 3)], 0) / followed + spare / (len(single) + 1)

    def chance(a, b):
        if not total[a]:
            return word(b)
        freed = sum(d2[min(n, 3)] for (x, _), n in pairs.items() if x == a)
        return (max(pairs[a, b] - d2[min(pairs[a, b], 3)], 0) + freed * word(b)) / total[a]

    tokens, n = split(text), sum(single.values())
    base = sum(math.log10((single[w] + 0.5) / (n + 0.5 * (len(single) + 1))) for w in tokens)
    whole = sum(chance("the", w) for w in single) + chance("the", "never seen")
    return len(tokens), sum(w in single for w in tokens), base, sum(math.log10(chance(*p)) for p in zip(["</s>"] + tokens, tokens)), whole


def test_equals_plain_version(spark):
    rng = random.Random(4)
    words = ["the", "The", "of", "é"] * 8 + [f"w{i}" for i in range(60)]
    training = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(80)]
    model = train(spark.createDataFrame([(t,) for t in training], "text string"))
    texts = [training[5], "the of unseen the w1", None, "", "", "unseen " * 3000]
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        *expected, whole = by_hand(training, texts[row.doc_id])
        assert tuple(row)[1:] == pytest.approx(tuple(expected)) and whole == pytest.approx(1)
    assert model.tokens == sum(len(t.split()) + 1 for t in training)


def test_learns_word_order(spark):
    rng = random.Random(9)
    text = lambda: " ".join(f"w{(i * 7) % 50}" for start in [rng.randrange(50)] for i in range(start, start + 30))
    model = train(spark.createDataFrame([(text(),) for _ in range(200)], "text string"))
    new = score_texts(spark.createDataFrame([(i, text()) for i in range(50)], "doc_id long, text string"), model).collect()
    assert np.mean([r.score for r in new]) > np.mean([r.base_score for r in new]) + 20


def test_nothing_to_learn_from(spark):
    model = train(spark.createDataFrame([], "text string"))
    rows = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).collect()
    assert tuple(rows[0]) == (1, 3, 0, 0.0, 0.0)


def test_long_words_are_told_apart(spark):
    known, unknown = twins()
    model = train(spark.createDataFrame([(known,)] * 3, "text string"))
    rows = score_texts(spark.createDataFrame([(0, known), (1, unknown)], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.n_known for r in rows} == {0: 2, 1: 1}
