"""Land a stream of report records into a replayable change log."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelkit.sources.tables import stream_table

BatchTransform = Callable[[DataFrame], dict[str, DataFrame]]


def land_stream(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    log_dir: str,
    checkpoint: str,
    transform: BatchTransform | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that writes each micro-batch under ``<log_dir>/<part>/batch=<id>``.

    ``transform`` maps a micro-batch to named outputs (default: the records
    themselves as ``records``).  Runs until the input present now is consumed.
    """
    transform = transform or (lambda df: {"records": df})

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for part, df in transform(batch).items():
            df.write.mode("overwrite").parquet(os.path.join(log_dir, part, f"batch={batch_id}"))

    source = stream_table(spark, tables_dir, table, max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
