import hashlib

import pytest
from pyspark.sql import functions as F

from funnelkit.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes):
    """The root, and for each leaf its siblings from the bottom up."""
    proofs, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, spot in enumerate(spots):
            run = spot // 16 * 16
            proofs[i] += nodes[run:spot] + nodes[spot + 1 : run + 16]
            spots[i] = spot // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def by_hand(rows):
    """Rows (doc_id, source, leaf, present), told apart by doc_id; whole trees are built anew for each changed leaf."""
    sources = sorted({s for _, s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    subtrees = {s: tree([r[2] for r in leaves[s]]) for s in sources}
    root, tops = tree([subtrees[s][0] for s in sources])
    result = {}
    for at, s in enumerate(sources):
        for i, (doc, _, digest, present) in enumerate(leaves[s]):
            changed = root
            if present != digest:
                sub = tree([r[2] for r in leaves[s][:i]] + [present] + [r[2] for r in leaves[s][i + 1 :]])[0]
                changed = tree([subtrees[x][0] if x != s else sub for x in sources])[0]
            result[doc] = (digest, subtrees[s][0], root, sha(*subtrees[s][1][i], *tops[at]), changed, changed == root)
    return result


@pytest.mark.parametrize("sizes", [[1], [2], [17, 1, 16], [1] * 20, [300, 5, 33]])
def test_equals_trees_built_by_hand(spark, sizes):
    rows, doc = [], 100
    for number, size in enumerate(sizes):
        for _ in range(size):
            doc -= 1
            digest = leaf(doc, number)
            rows.append((doc, None if number == 1 else f"s{number}é", digest, sha("changed") if doc % 9 == 0 else digest))
    found = manifest.verify_documents(spark.createDataFrame(rows, "doc_id long, source string, leaf string, present string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == by_hand(rows)


def test_more_than_one_block(spark):
    """9000 leaves of one source lie in three blocks; the root equals the one built by hand."""
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    rows = docs.withColumn("present", F.when(F.col("doc_id") % 2000 == 7, F.sha2(F.lit("x"), 256)).otherwise(F.col("leaf")))
    root, proofs = tree([sha(str(i)) for i in range(9000)])
    found = {r["doc_id"]: r for r in manifest.verify_documents(rows).collect()}
    assert len(found) == 9000 and {r["root"] for r in found.values()} == {root} == {r["subroot"] for r in found.values()}
    assert {i for i, r in found.items() if not r["verified"]} == {7, 2007, 4007, 6007, 8007}
    for i in (0, 4095, 4096, 8007, 8999):
        assert found[i]["proof_sha256"] == sha(*proofs[i])
    changed = [sha(str(i)) for i in range(9000)]
    changed[8007] = sha("x")
    assert found[8007]["folded_root"] == tree(changed)[0]


def test_hash_of_fields_and_odd_rows(spark):
    row = spark.createDataFrame([(7, None, "Ação: 3")], "a long, b string, c string")
    assert row.select(manifest.document_hash(F.col("a"), F.col("b"), F.col("c"))).first()[0] == leaf(7, None, "Ação: 3")
    schema = "doc_id long, source string, leaf string, present string, tree int, place string"
    assert manifest.verify_documents(spark.createDataFrame([], schema)).count() == 0
    twice = [(1, "a", leaf(1), leaf(1), 1, "")] * 2 + [(None, "a", leaf(2), None, 1, "")]
    found = manifest.verify_documents(spark.createDataFrame(twice, schema)).collect()
    assert {r["root"] for r in found} == {sha(leaf(2), leaf(1), leaf(1))}
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in found) == [(0, False), (1, True), (1, True)]
