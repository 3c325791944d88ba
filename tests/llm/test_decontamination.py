import random

import numpy as np

from funnelkit.llm.decontamination import drop_leaking, find_leaks, tile


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def greedy(a, b, least):
    """Greedy string tiling by trying all pairs of places."""
    free_a, free_b, covered = set(range(len(a))), set(range(len(b))), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n in free_a and j + n in free_b and a[i + n] == b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        covered += n
        free_a -= set(range(i, i + n))
        free_b -= set(range(j, j + n))


def test_tiles_equal_plain_version():
    rng = random.Random(3)
    for _ in range(40):
        a, b = ([rng.choice("abc") for _ in range(n)] for n in (25, 40))
        shared = [(i, j) for i in range(len(a) - 2) for j in range(len(b) - 2) if a[i : i + 3] == b[j : j + 3]]
        found = tile(*np.array(shared).reshape(-1, 2).T, 3) if shared else []
        assert sum(n for _, _, n in found) == greedy(a, b, 3)
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in found)


def test_finds_exact_and_reordered_items(spark):
    item, other = words(40, 1), words(30, 2)
    docs = [
        (1, " ".join(words(200, 3) + item + words(50, 4))),
        (2, " ".join(item[20:] + words(9, 5) + item[:20]).upper().replace(" ", ", ")),
        (3, " ".join(item[:15] + words(100, 6))),
        (4, None), (5, ""), (6, " ".join(sorted(item))), (1, " ".join(item)), (None, " ".join(other)),
        (7, " ".join(item * 400)),
    ]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, ""), (10, " ".join(item)), (14, "a b")], "item_id long, text string")
    found = sorted((r.doc_id or 0, r.item_id, r.covered_words) for r in find_leaks(df, benchmark).collect())
    assert found == [(0, 11, 30), (1, 10, 40), (1, 10, 40), (2, 10, 40), (7, 10, 40)]
    clean = drop_leaking(df, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6] and clean.columns == df.columns
    assert find_leaks(df.limit(0), benchmark).count() == 0 and find_leaks(df, benchmark.limit(0)).count() == 0
