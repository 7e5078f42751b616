"""Spark session and scratch-space helpers.

Jobs never pick a machine-local folder for intermediate output.  Anything a job
must write before it can read it back (a saved model, a CSV round trip, a
stream's progress) goes under the shared folder the session names in
``spark.checkpoint.dir``; without one these jobs stop with an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fleetgauge",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/fleetgauge/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as parquet under a new folder of the checkpoint root and
    return it read back.

    Used where one intermediate feeds several branches of a job: the
    intermediate is computed once, a lost executor does not recompute its
    lineage, and readers still get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to as many tasks as the session shuffles to.

    Spark merges shuffle partitions that are small on disk.  Rows with long,
    repeated ids are packed up to twenty times smaller there than in memory, so a
    merged task could have to sort gigabytes; a stated number is left as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
