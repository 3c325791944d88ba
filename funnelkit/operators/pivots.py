"""Grids and pivots for dashboard tables.

A "full grid" lists every observed row value against every observed column
value with zeros in the gaps.  The column values of a grid are a dimension's
distinct values (stores, categories, statuses): a handful, never data rows.
They are gathered into one small array per grid and attached to each row value
with a broadcast equi-join, then exploded, so no Cartesian product or nested
loop appears in the plan and the fact rows are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.session import materialize


def complete_grid(
    counts: DataFrame,
    row_keys: Sequence[str],
    col_key: str,
    measures: dict[str, Column],
    group_keys: Sequence[str] = (),
    col_values: DataFrame | None = None,
) -> DataFrame:
    """Every (row_keys) x observed ``col_key`` per ``group_keys``, with fills.

    ``counts`` holds the observed cells (``group_keys``, ``row_keys``,
    ``col_key`` and measure columns); ``measures`` maps each measure to the
    value of an empty cell.  ``col_values`` optionally gives the column values
    (with ``group_keys`` and ``col_key``) instead of those observed in counts.
    """
    group_keys = list(group_keys)
    # The counts are read three times (row values, column values, cells):
    # checkpoint the small aggregate once so its input is computed once.
    counts = materialize(counts)
    rows = counts.select(*group_keys, *row_keys).distinct()
    source = col_values if col_values is not None else counts
    # Structs keep a null column value as a value of its own.
    cols = source.groupBy(*group_keys).agg(F.collect_set(F.struct(col_key)).alias("_cols"))
    # The value sets are tiny; adaptive execution measures them at run time
    # and broadcasts them, so the row values are never shuffled to one task.
    if group_keys:
        grid = rows.join(cols, group_keys)
    else:
        # One value set for the whole grid: a scalar subquery, no join.
        grid = rows.withColumn("_cols", cols.select("_cols").scalar())
    grid = grid.select(*group_keys, *row_keys, F.explode("_cols").alias("_c")).select(
        *group_keys, *row_keys, F.col(f"_c.{col_key}").alias(col_key)
    )
    keys = [*group_keys, *row_keys, col_key]
    g = grid.alias("g")
    c = counts.select(*keys, *measures).alias("c")
    cond = None
    for k in keys:
        eq = F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}"))
        cond = eq if cond is None else cond & eq
    return g.join(c, cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys],
        *[F.coalesce(F.col(f"c.{m}"), fill).alias(m) for m, fill in measures.items()],
    )
