import math

import numpy as np
import pytest

from funnelkit.llm import hard_negatives
from funnelkit.llm.hard_negatives import build_tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def by_hand(rows, every=100, positives=5, negatives=10):
    whole = {}
    for i, v, label, _ in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = ([math.floor(256 * x) for x in v], label)
    result = set()
    for a, (vector, label) in whole.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in whole.items() if i != a)
        for score, p in [(-s, i) for s, i in ranked if whole[i][1] == label][:positives]:
            near = [(-s, i) for s, i in ranked if whole[i][1] != label and 30 * score <= -100 * s <= 90 * score]
            result |= {(a, p, rank, i, score, s) for rank, (s, i) in enumerate(near[:negatives], 1)}
    return result


@pytest.mark.parametrize("shard_rows", [150, 5000])
@pytest.mark.parametrize("length", [1.0, 40.0])
def test_equals_brute_force(spark, shard_rows, length):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 6))
    rows = [(i, [float(x) for x in centres[i % 9] + 0.4 * rng.normal(size=6)], i % 4, "x") for i in range(1500)]
    rows = [(i, [x * (1 if i % 50 else length) for x in v], label, y) for i, v, label, y in rows]  # vectors of unlike lengths
    rows += [(i, rows[7][1], i % 2, "x") for i in range(1500, 2300)]  # one vector hundreds of times: ties
    rows += [(3000, None, 1, None), (3100, [None] * 6, 1, None), (3200, [float("nan")] * 6, 1, "x"), (3300, rows[0][1], None, "x"), (-100, [0.0] * 6, 2, "x")]
    found = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), shard_rows=shard_rows, query_rows=8).collect()]
    assert set(found) == by_hand(rows) and len(found) == len(set(found)) > 100


def test_tree_rules_out_siblings():
    """Tight clusters far apart: a query's ring meets only its own."""
    rng = np.random.default_rng(1)
    matrix = np.round(np.repeat(rng.normal(size=(10, 8)) * 1000, 300, axis=0) + rng.normal(size=(3000, 8)))
    tree = build_tree(np.arange(3000), np.arange(3000) % 2, matrix)
    squares = (matrix[:1] ** 2).sum(1)
    score = squares - 50.0
    distance = hard_negatives.distances(matrix[:1], tree.points)
    open_ = [c for c in range(len(tree.children)) if hard_negatives.may_hold(tree, c, distance, squares, score, np.array([np.inf]))[0]]
    assert 1 <= len(open_) < len(tree.children)


def test_few_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.5, 0.5], 2, ""), (3, [0.5], 2, ""), (4, [], 2, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 256 * 256, 256 * 128)]


def test_copies_of_queries_are_not_broadcast(spark):
    rows = spark.range(400).selectExpr("id AS vec_id", "array(cast(id % 7 AS double), 1d) AS embedding", "cast(id % 2 AS int) AS label")
    found = mine_hard_negatives(rows, shard_rows=100, query_rows=4)
    assert found.collect()
    assert "BroadcastHashJoin [place" not in found._jdf.queryExecution().executedPlan().toString()
