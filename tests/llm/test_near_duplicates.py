import random
from collections import Counter

import numpy as np
import pyarrow as pa

from funnelkit.llm.near_duplicates import block_links, components, drop_near_duplicates, near_duplicate_classes, overlap, signatures


def similarity(a, b):
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a.split(), b.split()))
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}".replace(".", "")
    return " ".join(words)


def test_registers_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    a, b = rng.integers(0, 30, 40), rng.integers(0, 30, 40)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    text = np.repeat([0, 1], 40)
    weight = np.append(a, b)
    keep = weight > 0
    times = signatures(text[keep], np.append(grams, grams)[keep], weight[keep], 2, size=20_000)
    assert abs((times[0] == times[1]).mean() - expected) < 0.015


def test_overlap_equals_counters():
    rng = random.Random(2)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(5, 60))) for _ in range(80)]
    found = overlap(pa.array(texts[:40]), pa.array(texts[40:]))
    assert np.allclose(found, [similarity(*p) for p in zip(texts[:40], texts[40:])])


def test_components(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}


def test_links_of_a_block_join_the_same_classes_as_all_its_pairs():
    rng = np.random.default_rng(3)
    for _ in range(20):
        base = rng.integers(0, 50, (4, 30))
        texts = [np.unique(np.where(rng.random(30) < 0.08, rng.integers(50, 90, 30), base[i % 4]), return_counts=True) for i in range(24)]
        asks, label = rng.random(24) < 0.5, np.arange(24)
        ends = np.append(0, np.cumsum([len(g) for g, _ in texts]))
        links = block_links(asks, label, ends, *(np.concatenate(x) for x in zip(*texts)), 0.8)

        def classes(pairs):
            found = list(range(24))
            for a, b in pairs:
                found = [min(found[a], found[b]) if c in (found[a], found[b]) else c for c in found]
            return found

        counts = [Counter(dict(zip(*(x.tolist() for x in t)))) for t in texts]
        pairs = [(a, b) for a in range(24) for b in range(24) if asks[a] and not asks[b]]
        alike = [(a, b) for a, b in pairs if (counts[a] & counts[b]).total() / (counts[a] | counts[b]).total() >= 0.8]
        assert classes(links) == classes(alike)
        assert len(links) == 24 - len(set(classes(alike)))


def test_classes_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(60, 200))) for _ in range(60)]
    for text in texts[:25]:
        texts += [changed(rng, text, rng.choice((0, 1, 2, 4))) for _ in range(4)]
    texts += [texts[0]] * 50
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    odd = [(900, None), (901, ""), (902, "..."), (903, "a b"), (904, "A, b!"), (905, "a c"), (None, texts[0]), (906, "x " * 9000), (0, texts[0])]
    docs = spark.createDataFrame([(*r, 1) for r in [*enumerate(texts), *odd]], "doc_id long, text string, class_id int")
    found = dict(map(tuple, near_duplicate_classes(docs).collect()))
    expected = {i: root(i) for i in range(len(texts))} | {900: 900, 901: 901, 902: 902, 903: 903, 904: 903, 905: 905, 906: 906, None: None}
    assert found == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, c in expected.items() if i == c)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_all_copies_of_one_original_are_found(spark):
    # Each copy is 0.81 like the original and about 0.66 like the other copies.
    rng = random.Random(7)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(original)]
    for copy in range(3000):
        words = original.copy()
        for place in rng.sample(range(4, 196, 5), 4):
            words[place] = f"new{copy}x{place}"
        texts.append(" ".join(words))
    assert similarity(texts[0], texts[1]) >= 0.8 > similarity(texts[1], texts[2])
    docs = spark.createDataFrame([*enumerate(texts, 1)], "doc_id long, text string")
    assert {r.class_id for r in near_duplicate_classes(docs).collect()} == {1}
