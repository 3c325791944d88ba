"""Exact nearest vectors by inner product, with block-at-a-time pruning.

The vectors are dealt into shards.  A shard orders its vectors by likeness,
cuts them into small blocks and notes the largest and smallest value of each
component (term) in a block.  The sum over a query's terms of the best such
value bounds every score in the block.  A query visits the blocks from the
highest bound down, scores them from the block's own matrix, and stops once the
next bound lies below its k-th best score.  Nothing is approximate.

Shards and groups of queries meet as whole blocks of rows, never row by row.
Each shard needs its own copy of the queries, which Spark leaves out when it
guesses the size of a join's inputs.  So the join asks to be a merge join: a
broadcast would gather all copies in the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 128
MOST_SHARD_ROWS = 65536
PACKED = "place int, width int, ids binary, matrix binary"


def rows_a_shard(total: int, least: int) -> int:
    """Rows for one shard: ``least`` up to 64 shards, then larger ones, as every shard takes a copy of the queries."""
    return max(least, min(total // 64, MOST_SHARD_ROWS))


def narrow(matrix: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest integer type that holds them."""
    largest = max(float(matrix.max(initial=0)), -float(matrix.min(initial=0)))
    kinds = [kind for kind in (np.int8, np.int16, np.int32) if largest <= np.iinfo(kind).max]
    return matrix.astype(kinds[0]) if kinds else matrix


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a group's ids and its matrix of integers."""
    rows = rows.sort_values("vec_id")
    matrix = np.array(rows["terms"].tolist(), dtype=np.int64).reshape(len(rows), -1)
    ids = rows["vec_id"].to_numpy(np.int64)
    return pd.DataFrame([[rows["place"].iloc[0], matrix.shape[1], ids.tobytes(), pickle.dumps(narrow(matrix))]], columns=["place", "width", "ids", "matrix"])


def like_blocks(matrix: np.ndarray, rows: int = BLOCK_ROWS) -> list[np.ndarray]:
    """Row numbers in blocks: halve by the most varied component until ``rows`` are left."""
    waiting, done = [np.arange(len(matrix))], []
    while waiting:
        part = waiting.pop()
        if len(part) <= rows:
            done.append(part)
            continue
        values = matrix[part, np.argmax(matrix[part].std(axis=0))] if matrix.shape[1] else np.zeros(len(part))
        order = part[np.argsort(values, kind="stable")]
        waiting += [order[: len(order) // 2], order[len(order) // 2 :]]
    return done


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_shard(
    queries: np.ndarray, query_ids: np.ndarray, matrix: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best rows, the query's own id left out.

    Unused places hold the smallest integer.  Sums are exact: doubles hold them
    while they stay below 2**53, otherwise integers are multiplied.
    """
    none = np.iinfo(np.int64).min + 1
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(matrix).max(initial=0)) * max(matrix.shape[1], 1)
    kind = np.float64 if largest < 2**53 else np.int64
    queries, matrix = queries.astype(kind), matrix.astype(kind)
    blocks = like_blocks(matrix)
    high = np.array([matrix[b].max(axis=0) for b in blocks])
    low = np.array([matrix[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), none)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        block = visits[active, turn]
        open_ = bounds[active, block] >= best[active, -1]
        active, block = active[open_], block[open_]
        if not len(active):
            break
        for number in np.unique(block):
            who, rows = active[block == number], blocks[number]
            scores = (queries[who] @ matrix[rows].T).astype(np.int64)
            found = np.broadcast_to(ids[rows], scores.shape)
            scores = np.where(found == query_ids[who, None], none, scores)
            best[who], best_ids[who] = _best(np.hstack([best[who], scores]), np.hstack([best_ids[who], found]), k)
    return best, best_ids


def top_k_inner_products(
    vectors: DataFrame, k: int = 5, scale: int = 256, every: int = 50, shard_rows: int = 4096, query_rows: int = 1024
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best rows for each query.

    Components become floor(``scale`` * x).  Queries are the rows whose
    ``vec_id`` is divisible by ``every``; candidates are all rows but the
    query's own, ties go to the smaller ``vec_id``.  Vectors that are null or
    hold null or non-finite components take no part, nor do rows without
    ``vec_id``.  Rows that repeat a ``vec_id`` are one vector (the smallest).
    Vectors meet only those with as many components.  Scores are 64-bit integers.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    )
    terms = usable.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("terms")
    )
    terms = terms.groupBy("vec_id").agg(F.min("terms").alias("terms"))
    counts = terms.agg(F.count("*").alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("queries")).first()
    shards, groups = max(1, -(-counts["rows"] // rows_a_shard(counts["rows"], shard_rows))), max(1, -(-counts["queries"] // query_rows))

    def packed(rows: DataFrame, places: int) -> DataFrame:
        placed = rows.withColumn("place", F.pmod(F.xxhash64("vec_id"), F.lit(places)).cast("int"))
        return placed.groupBy("place", F.size("terms").alias("width")).applyInPandas(_pack, PACKED)

    rows = packed(terms, shards)
    queries = packed(terms.where(F.col("vec_id") % every == 0), groups).select(
        "width", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("place"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                query_ids, ids = np.frombuffer(pair.query_ids, np.int64), np.frombuffer(pair.ids, np.int64)
                wanted = pickle.loads(pair.queries).astype(np.int64)
                matrix = pickle.loads(pair.matrix).astype(np.int64)
                scores, found = search_shard(wanted, query_ids, matrix, ids, k)
                real = found.ravel() != np.iinfo(np.int64).max
                real &= scores.ravel() > np.iinfo(np.int64).min + 1
                yield pd.DataFrame(
                    {"query_id": np.repeat(query_ids, k)[real], "vec_id": found.ravel()[real], "score": scores.ravel()[real]}
                )

    near = queries.join(rows.hint("merge"), ["place", "width"]).mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth vector."""
    return top_k_inner_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
