"""A Merkle manifest of a dataset: one root hash that vouches for every document.

Documents are the leaves of one tree for each source, and the roots of the
sources are the leaves of a last tree.  A node is the hash of up to 16 children.
Its parent keeps a copy of the hash state before each child slot, so checking a
changed leaf resumes that state with the new hash and the siblings to its right,
and never reads the documents again.

Spark works on blocks of 4096 consecutive nodes, three levels of a tree.  A block
hands its root up to the next table of nodes, which is 4096 times as small, and
gets back the siblings on the way from its root to the top.  So neither the
largest source nor the number of sources has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.llm.storage import stored

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
DIGEST = 64  # bytes of a digest as hex text

PATH = "path array<struct<left: binary, right: binary>>, subroot string, root string"


def document_hash(*fields: Column) -> Column:
    """SHA-256 of the fields: ``-`` for null, else the byte count, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_to_root(nodes: int) -> int:
    """How many levels lie above so many nodes."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


class Block:
    """Up to ``BLOCK`` consecutive nodes of a tree and the levels above them.

    ``total`` is the number of nodes that the tree has on the lowest level: a
    tree that fits into the block ends at its root.
    """

    def __init__(self, digests: Sequence[str], total: int) -> None:
        run = FANOUT * DIGEST
        self.levels = ["".join(digests).encode()]
        self.states = []  # by level: the parent's hash state before each child
        for _ in range(min(BLOCK_LEVELS, levels_to_root(total))):
            below, above, states = self.levels[-1], [], []
            for start in range(0, len(below), run):
                parent = hashlib.sha256()
                for child in range(start, min(start + run, len(below)), DIGEST):
                    states.append(parent.copy())
                    parent.update(below[child : child + DIGEST])
                above.append(parent.hexdigest())
            self.states.append(states)
            self.levels.append("".join(above).encode())

    @property
    def root(self) -> str:
        return self.levels[-1].decode()

    def siblings(self, node: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of the node and of its ancestors."""
        found = []
        for level in self.levels[:-1]:
            parent = node // FANOUT
            start, end = parent * FANOUT * DIGEST, (parent + 1) * FANOUT * DIGEST
            found.append((level[start : node * DIGEST], level[(node + 1) * DIGEST : end]))
            node = parent
        return found

    def saved(self, node: int) -> list:
        """The hash states before the slots of the node and of its ancestors."""
        return [states[node // FANOUT**level] for level, states in enumerate(self.states)]


def fold(digest: str, states: list, siblings: list[tuple[bytes, bytes]]) -> str:
    """The root that ``digest`` leads to in the place of the original node."""
    for state, (_, right) in zip(states, siblings, strict=True):
        parent = state.copy()
        parent.update(digest.encode())
        parent.update(right)
        digest = parent.hexdigest()
    return digest


def numbered(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within ``tree``) and ``total``, the tree's size.

    Rows are dealt by ranges of tree and order, so a large tree spans many tasks.
    """
    dealt = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), name)
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = dealt.groupBy("tree", "part").count()
    sizes = sizes.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(tree).alias("total"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    placed = dealt.withColumn("within", within).join(sizes, ["tree", "part"])
    return placed.withColumn("place", F.col("before") + F.col("within") - 1).drop("part", "within", "before")


def by_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))


def raised(nodes: DataFrame) -> DataFrame:
    """One node for each block: tree, place, total, digest."""

    def raise_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first, total = rows.iloc[0], int(rows["total"].iloc[0])
        return pd.DataFrame([[first["tree"], first["block"], -(-total // BLOCK), Block(rows["digest"], total).root]], columns=["tree", "place", "total", "digest"])

    narrow = by_block(nodes.select("tree", "place", "total", "digest"))
    return narrow.groupBy("tree", "block").applyInPandas(raise_block, "tree string, place long, total long, digest string")


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and the smaller tables above them; the last holds the root of each tree."""
    tables = [nodes]
    while True:
        most = tables[-1].agg(F.max("total")).first()[0] or 0
        tables.append(stored(raised(tables[-1]), "manifest-nodes"))
        if most <= BLOCK:
            return tables


def handed_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For every node: the siblings on its way to the top, the root of its tree and the last root.

    ``above`` holds the same for the root of each block (tree, place).  Where its
    ``subroot`` is null, the nodes are themselves the roots of trees.
    """

    def hand_down(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("place"), top.iloc[0]
        block, rest = Block(rows["digest"], int(rows["total"].iloc[0])), list(top["path"])
        paths = [[{"left": a, "right": b} for a, b in block.siblings(i)] + rest for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "digest": rows["digest"], "path": paths, "subroot": top["subroot"], "root": top["root"]})

    left, right = by_block(nodes).groupBy("tree", "block"), above.withColumnRenamed("place", "block").groupBy("tree", "block")
    return left.cogroup(right).applyInPandas(hand_down, f"tree string, place long, digest string, {PATH}")


def verify_documents(leaves: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaves`` holds ``doc_id``, ``source``, ``leaf`` (the hash of the document as
    the manifest knows it) and ``present`` (its hash as found now; null: it is
    gone).  The leaves of a source ascend by ``doc_id``, null first, repeated ones
    by hash; sources ascend by their UTF-8 bytes, null first.  ``proof_sha256`` is
    the hash of all siblings from the leaf to the root.  ``folded_root`` is the
    root that the present hash leads to; a document that is gone has none and
    isn't verified.  No leaves give no rows.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null sorts first
    rows = stored(leaves.select(source.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "present"), "manifest-leaves")
    documents = numbered(rows, ["doc_id", "digest", "present"], "manifest-order")
    tables = climb(documents)
    subroots = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = numbered(subroots, ["source"], "manifest-sources")
    tops = climb(sources)

    path = tops[-1].select("tree", "place", F.expr("array()").cast("array<struct<left: binary, right: binary>>").alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(tops[:-1]):
        path = handed_down(nodes, path)
    names = sources.select("place", F.col("source").alias("tree"))
    path = path.drop("tree", "subroot").join(names, "place").select("tree", F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(tables[1:-1]):
        path = handed_down(nodes, path)

    def check(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("place"), top.iloc[0]
        block = Block(rows["digest"], int(rows["total"].iloc[0]))
        rest = [(step["left"], step["right"]) for step in top["path"]]
        states = [hashlib.sha256(left) for left, _ in rest]
        proofs, roots = [], []
        for node, present in enumerate(rows["present"]):
            siblings = block.siblings(node) + rest
            proofs.append(hashlib.sha256(b"".join(part for step in siblings for part in step)).hexdigest())
            roots.append(None if present is None else fold(present, block.saved(node) + states, siblings))
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": top["subroot"], "root": top["root"],
            "proof_sha256": proofs, "folded_root": roots, "verified": [r == top["root"] for r in roots],
        })

    left, right = by_block(documents).groupBy("tree", "block"), path.withColumnRenamed("place", "block").groupBy("tree", "block")
    result = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return left.cogroup(right).applyInPandas(check, result)
