import math

import numpy as np
import pytest

from funnelkit.llm.vector_search import top_k_inner_products


def by_hand(rows, every=50, k=5):
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = set()
    for q in whole:
        if q % every == 0:
            near = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            result |= {(q, rank, i, -s) for rank, (s, i) in enumerate(near[:k], 1)}
    return result


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_equals_brute_force(spark, scale):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    rows = [(int(i), [float(x) for x in (base[i % 12] + 0.1 * rng.normal(size=8)) * scale]) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(900, 1100)]  # one vector many times: ties
    rows += [(2000, None), (2050, [None] * 8), (2100, [float("nan")] * 8), (2150, [float("inf")] + [0.0] * 7), (-50, [0.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k_inner_products(df, shard_rows=300, query_rows=8).collect()
    assert {tuple(r) for r in found} == by_hand(rows) and len(found) == len(by_hand(rows))


def test_few_or_no_candidates(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_k_inner_products(spark.createDataFrame([], schema)).count() == 0
    pair = spark.createDataFrame([(0, [1.0, -0.001]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [1.0])], schema)
    assert [tuple(r) for r in top_k_inner_products(pair).collect()] == [(0, 1, 1, 256 * 128 - 128)]


def test_copies_of_queries_are_not_broadcast(spark):
    rows = spark.range(400).selectExpr("id AS vec_id", "array(cast(id AS double), 1d) AS embedding")
    found = top_k_inner_products(rows, shard_rows=100, query_rows=4)
    assert len(found.collect()) == 8 * 5
    assert "BroadcastHashJoin [place" not in found._jdf.queryExecution().executedPlan().toString()
