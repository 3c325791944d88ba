"""Exact, distributed row numbering.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned and sorted by the order column, each
partition is numbered where it lies, and a tiny table of per-partition counts
(one row per partition) supplies the offsets.  So the rows are shuffled once.
The local numbers are checkpointed first, so a recomputation can never
re-shuffle rows into other partitions and renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.session import materialize

LOCAL_BITS = 33

def number_rows(df: DataFrame, order: Sequence[str], start: Column | int = 1, name: str = "position") -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (unique order keys)."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above LOCAL_BITS and the row's place in it below.
    tagged = materialize(ranged.withColumn("_id", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_id", LOCAL_BITS))
    numbered = tagged.withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (base + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_id", "_part", "_local", "_offset")
    )
