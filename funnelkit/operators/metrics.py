"""Reusable aggregates: ranking, top-k and total rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under ``order`` with rank 1..k.

    ``orderBy().limit()`` plans as a distributed partial top-k
    (TakeOrderedAndProject), so only k rows per partition travel; the rank
    is then numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_report(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Staff rows by a measure, highest first, nulls last, ties by name."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc(name))


def rank_small(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number the rows of an already aggregated, dimension-sized table 1..n.

    Meant for one-row-per-store style results (a few hundred rows), where a
    single ordered window is cheaper than any distributed scheme.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_total_row(df: DataFrame, label_col: str, numeric: Sequence[str], label: str = "Total") -> DataFrame:
    """Append one row with the numbers summed and the text columns ''.

    The total is a separate global aggregate, so even an empty input gets its
    total row (a roll-up of nothing would have none).
    """
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).cast(df.schema[c].dataType) for c in numeric}
    total = df.agg(*[v.alias(k) for k, v in sums.items()])
    def filler(c: str) -> Column:
        dtype = df.schema[c].dataType
        if c == label_col:
            return F.lit(label).cast(dtype)
        if dtype.typeName() == "string":
            return F.lit("")
        return F.lit(None).cast(dtype)

    total = total.select(*[F.col(c) if c in numeric else filler(c).alias(c) for c in df.columns])
    return df.unionByName(total)


def section_totals(
    df: DataFrame,
    section_col: str,
    sections: Sequence[str],
    label_col: str,
    numeric: Sequence[str],
    label: str = "Total",
) -> DataFrame:
    """One total row per listed section (numbers summed, text ''), even for an
    empty section.  A single global aggregate computes every section's sums."""
    sums = [
        F.coalesce(F.sum(F.when(F.col(section_col) == F.lit(s), F.col(c))), F.lit(0)).cast(df.schema[c].dataType).alias(f"{c}__{i}")
        for i, s in enumerate(sections)
        for c in numeric
    ]
    agg = df.agg(*sums)
    per_section = F.array(*[
        F.struct(F.lit(s).alias(section_col), *[F.col(f"{c}__{i}").alias(c) for c in numeric])
        for i, s in enumerate(sections)
    ])
    exploded = agg.select(F.explode(per_section).alias("t")).select("t.*")

    def filler(c: str) -> Column:
        dtype = df.schema[c].dataType
        if c == label_col:
            return F.lit(label).cast(dtype)
        if dtype.typeName() == "string":
            return F.lit("")
        return F.lit(None).cast(dtype)

    return exploded.select(
        *[F.col(c) if c in numeric or c == section_col else filler(c).alias(c) for c in df.columns]
    )
