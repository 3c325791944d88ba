"""Spark session and lineage helpers shared by jobs and tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every funnelkit job relies on: adaptive execution re-plans joins
# and partition counts at run time, splits skewed join partitions, and the
# session time zone is pinned so wall-clock times never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "funnelkit",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings.

    On a cluster, leave ``master`` unset so spark-submit decides; locally pass
    ``local[N]``.  The Spark web UI stays off: jobs are batch runs.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several outputs reuse.

    The rows are written to the session's shared checkpoint folder, so a lost
    executor never forces a recomputation of the whole upstream plan.  Without
    a checkpoint folder (an interactive session) the result is cached instead.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist()


def state_folder(spark: SparkSession, name: str, given: str | None = None) -> str:
    """A folder for streaming progress or versioned output.

    An explicit folder wins; otherwise a fresh, uniquely named sub-folder of
    the session's shared checkpoint folder is used.
    """
    if given:
        return given
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{name}: pass a folder or set spark.checkpoint.dir to a shared location")
        # A local session runs on one machine, so its temporary folder is shared.
        import tempfile

        return tempfile.mkdtemp(prefix=f"funnelkit-{name}-")
    import uuid

    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
