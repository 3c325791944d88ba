"""Hard negatives for contrastive training, from a multiway hyperplane tree.

A hard negative scores nearly as high as a true match but has another label.
The search runs over a tree of split points: every vector lies under its nearest
split point, and each split point keeps the range of its distances to every
sibling's vectors.  A query looks for scores within a window.  Around the query
that window is a ring, and a sibling whose range misses the ring cannot hold a
wanted vector, by the triangle inequality.  What remains is scored exactly.

The top split points come from a bounded sample and deal all vectors into
cells; a crowded cell is dealt on into shards of a few thousand vectors.  Each
shard holds its own tree and its distances to the top split points.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.llm.storage import stored
from funnelkit.llm.vector_search import narrow, rows_a_shard

LEAF_ROWS = 1024
SPLIT_POINTS = 16
NO_ID = np.iinfo(np.int64).max


class Leaf(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    longest: float  # greatest squared length


class Node(NamedTuple):
    points: np.ndarray  # the split points, one a row
    near: np.ndarray  # least distance from split point i to the vectors of subtree j
    far: np.ndarray  # greatest such distance
    low: np.ndarray  # least squared length in subtree j
    high: np.ndarray  # greatest squared length
    children: list


class Queries(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    low: np.ndarray  # least score wanted
    high: np.ndarray  # greatest score wanted
    alike: bool  # wanted: the same label, or any other


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every point."""
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def spread_points(matrix: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows, each as far as possible from those before it."""
    chosen = [0]
    gap = distances(matrix, matrix[:1])[:, 0]
    while len(chosen) < count and gap.max(initial=0) > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(matrix, matrix[chosen[-1:]])[:, 0])
        gap[chosen] = 0
    return matrix[chosen]


def ranges(distance: np.ndarray, matrix: np.ndarray, members: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """What a node keeps of its subtrees: distance ranges and squared lengths."""
    squares = (matrix**2).sum(1)
    return (
        np.array([distance[m].min(0) for m in members]).T,
        np.array([distance[m].max(0) for m in members]).T,
        np.array([squares[m].min() for m in members]),
        np.array([squares[m].max() for m in members]),
    )


def build_tree(ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray) -> Node | Leaf:
    """The tree of these vectors.  Equal vectors that fill a leaf stay in one."""
    leaf = Leaf(ids, labels, narrow(matrix), float((matrix**2).sum(1).max()))
    wanted = min(SPLIT_POINTS, -(-len(ids) // LEAF_ROWS))
    points = spread_points(matrix[:: max(1, len(matrix) // 1024)], wanted)
    distance = distances(matrix, points)
    nearest = distance.argmin(1)
    kept = np.unique(nearest)
    if len(kept) < 2:
        return leaf
    members = [np.flatnonzero(nearest == j) for j in kept]
    children = [build_tree(ids[m], labels[m], matrix[m]) for m in members]
    return Node(points[kept], *ranges(distance[:, kept], matrix, members), children)


def may_hold(node: Node, child: int, distance: np.ndarray, squares: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which queries can find a score from ``low`` to ``high`` in a subtree.

    A vector x scores s against a query q when |q - x|^2 = |q|^2 + |x|^2 - 2 s.
    """
    outer = squares + node.high[child] - 2 * low
    inner = np.sqrt(np.maximum(squares + node.low[child] - 2 * high, 0))
    slack = 1e-6 * (1 + np.sqrt(squares) + np.sqrt(node.high[child]))
    reach = np.sqrt(np.maximum(outer, 0)) + slack
    least = np.maximum(inner[:, None] - distance, distance - reach[:, None]) - slack[:, None]
    meets = (least <= node.far[:, child]) & (distance + reach[:, None] >= node.near[:, child])
    return (low <= high) & (outer >= -(slack**2)) & meets.all(1)


class Search:
    """The ``k`` best wanted vectors of each query so far; unused places hold ``NO_ID``."""

    def __init__(self, queries: Queries, k: int) -> None:
        self.queries, self.k = queries, k
        self.squares = (queries.matrix**2).sum(1)
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), NO_ID)

    def low(self, who: np.ndarray) -> np.ndarray:
        """The least score that can still enter."""
        return np.maximum(self.queries.low[who], self.scores[who, -1])

    def visit(self, node: Node | Leaf, who: np.ndarray) -> None:
        """Search a subtree for the queries ``who``: first the child nearest to each, then the others."""
        if isinstance(node, Leaf):
            self.score(node, who)
            return
        distance = distances(self.queries.matrix[who], node.points)
        nearest = distance[:, : len(node.children)].argmin(1)
        for first in (True, False):
            for number, child in enumerate(node.children):
                rows = np.flatnonzero((nearest == number) == first)
                some = who[rows]
                open_ = may_hold(node, number, distance[rows], self.squares[some], self.low(some), self.queries.high[some])
                if open_.any():
                    self.visit(child, some[open_])

    def score(self, leaf: Leaf, who: np.ndarray) -> None:
        queries = self.queries
        # Integers and their sums are exact as floats of 32 bits up to 2**24, and of 64 bits up to 2**53.
        kind = np.float32 if self.squares[who].max() * leaf.longest < 2.0**48 else np.float64
        scores = queries.matrix[who].astype(kind) @ leaf.matrix.astype(kind).T
        rows, columns = np.nonzero((scores >= self.low(who)[:, None]) & (scores <= queries.high[who, None]))
        asking = who[rows]
        wanted = ((queries.labels[asking] == leaf.labels[columns]) == queries.alike) & (queries.ids[asking] != leaf.ids[columns])
        asking, found = asking[wanted], scores[rows[wanted], columns[wanted]].astype(np.float64)
        if not len(asking):
            return
        changed = np.unique(asking)
        asking = np.concatenate([asking, changed.repeat(self.k)])
        found = np.concatenate([found, self.scores[changed].ravel()])
        ids = np.concatenate([leaf.ids[columns[wanted]], self.ids[changed].ravel()])
        order = np.lexsort((ids, -found, asking))
        starts = np.searchsorted(asking[order], changed)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[changed], self.ids[changed] = found[best], ids[best]


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, terms: one row for each vector that takes part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    one = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), terms.alias("terms"))).alias("row"))
    return one.select("vec_id", "row.*")


def _matrix(terms: pd.Series) -> np.ndarray:
    """The rows as doubles, in which sums of products below 2**53 are exact."""
    return np.array(terms.tolist(), dtype=np.int64).reshape(len(terms), -1).astype(np.float64)


def plant_trees(rows: DataFrame, shard_rows: int, top_points: int, sample_rows: int) -> tuple[DataFrame, int]:
    """place, width, tree: every vector in the tree of one shard; and the number of places.

    The top split points are chosen among ``sample_rows`` vectors at most.
    """
    total = rows.count()
    shard_rows = rows_a_shard(total, shard_rows)
    # Thinned out first: every task sends its own first ``sample_rows`` rows to the driver.
    some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < 4 * sample_rows)
    sample = some.select("terms").orderBy(F.xxhash64("vec_id")).limit(sample_rows).toPandas()["terms"]
    wanted = min(top_points, -(-total // shard_rows))
    points = {w: spread_points(_matrix(part), wanted) for w, part in sample.groupby(sample.map(len))}

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = batch["terms"].map(len)
            batch["cell"] = 0
            for w, part in batch["terms"].groupby(width):
                if w in points:
                    batch.loc[part.index, "cell"] = distances(_matrix(part), points[w]).argmin(1)
            yield batch

    placed = stored(rows.mapInPandas(cells, "vec_id long, label long, terms array<long>, cell long"), "vector-cells")
    sizes = {r["cell"]: -(-r["count"] // shard_rows) for r in placed.groupBy("cell").count().collect()}  # a row for each top split point
    first, places = {}, 0
    for cell, parts in sorted(sizes.items()):
        first[cell], places = places, places + parts
    start = F.element_at(F.array(*[F.lit(first.get(c, 0)) for c in range(max(sizes, default=0) + 1)]), F.col("cell").cast("int") + 1)
    parts = F.element_at(F.array(*[F.lit(sizes.get(c, 1)) for c in range(max(sizes, default=0) + 1)]), F.col("cell").cast("int") + 1)
    dealt = placed.withColumn("place", (start + F.pmod(F.xxhash64("vec_id"), parts)).cast("int"))

    def plant(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        matrix = _matrix(shard["terms"])
        tree = build_tree(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), matrix)
        top = points.get(matrix.shape[1], matrix[:1])
        root = Node(top, *ranges(distances(matrix, top), matrix, [np.arange(len(matrix))]), [tree])
        return pd.DataFrame({"place": [shard["place"].iloc[0]], "width": [matrix.shape[1]], "tree": [pickle.dumps(root)]})

    trees = dealt.groupBy("place", F.size("terms").alias("width")).applyInPandas(plant, "place int, width int, tree binary")
    return stored(trees, "vector-trees"), places


def best_in_window(queries: DataFrame, groups: int, trees: DataFrame, places: int, k: int, alike: bool, low: int = 0, high: int = 0) -> DataFrame:
    """The queries' ``k`` best vectors over all shards, as columns ``rank``, ``vec_id`` and ``score``.

    With ``alike`` they share the query's label and any score will do.  If not,
    they have another label and ``low`` to ``high`` percent of ``positive_score``.
    """

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"width": [len(rows["terms"].iloc[0])], "queries": [pickle.dumps((rows.drop(columns=["group", "terms"]), narrow(_matrix(rows["terms"]))))]})

    group = F.pmod(F.xxhash64("query_id", "positive_id"), F.lit(max(1, groups))).cast("int")
    blocks = queries.withColumn("group", group).groupBy("group", F.size("terms")).applyInPandas(packed, "width int, queries binary")
    visits = blocks.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(max(places, 1) - 1))))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, tree in zip(batch["queries"], batch["tree"], strict=True):
                rows, matrix = pickle.loads(block)
                score = rows["positive_score"].to_numpy()
                ends = (np.full(len(rows), -np.inf), np.full(len(rows), np.inf)) if alike else (-(-low * score // 100), high * score // 100)
                search = Search(Queries(rows["query_id"].to_numpy(), rows["label"].to_numpy(), matrix.astype(np.float64), *ends, alike), k)
                search.visit(pickle.loads(tree), np.arange(len(rows)))
                real = search.ids.ravel() != NO_ID
                found = rows[["query_id", "positive_id", "positive_score"]].loc[rows.index.repeat(k)[real]]
                yield found.assign(vec_id=search.ids.ravel()[real], score=search.scores.ravel()[real].astype(np.int64))

    # A merge join: Spark's guess of the inputs' size leaves out the copies of the
    # queries, and a broadcast would gather them all in the driver.
    found = visits.join(trees.hint("merge"), ["place", "width"]).mapInPandas(
        find, "query_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    shard_rows: int = 8192,
    query_rows: int = 1024,
    top_points: int = 64,
    sample_rows: int = 4096,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest inner
    products.  For each, the ``negatives`` best rows of other labels follow whose
    score is ``low`` to ``high`` percent of the positive's.  Components become
    floor(``scale`` * x); ties go to the smaller ``vec_id``.

    Rows without ``vec_id`` or label, and vectors that are null or hold null or
    non-finite components, take no part.  A repeated ``vec_id`` counts once (its
    smallest label and vector).  Vectors meet those with as many components.  An
    anchor without positives, or a positive without negatives, has no row.
    Inner products must stay below 2**53.  Other columns are ignored.
    """
    rows = stored(usable_vectors(vectors, scale), "vectors")
    trees, places = plant_trees(rows, shard_rows, top_points, sample_rows)
    anchors = rows.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    groups = -(-anchors.count() // query_rows)
    asked = anchors.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"))
    matches = best_in_window(asked, groups, trees, places, positives, alike=True)
    pairs = matches.select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = best_in_window(pairs.join(anchors, "query_id"), groups * positives, trees, places, negatives, False, low, high)
    return found.select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
