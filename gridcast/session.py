"""Session and storage helpers.

Every job that writes an intermediate or output table puts it under the shared
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point
at storage every executor can reach (HDFS, object store); only a local-mode
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CKPT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "gridcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing.

    A cluster names it in ``spark.checkpoint.dir``; we read that setting and
    only create a folder of our own for a local-mode session that lacks it.
    """
    path = spark.conf.get(_CKPT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="gridcast-ckpt-")
        spark.conf.set(_CKPT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for a job's written tables."""
    return "/".join([shared_dir(spark), "gridcast", *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (never reused, never cleared)."""
    return output_dir(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Cuts the lineage at a durable table in shared storage, so later stages and
    retries after a lost executor restart from the written files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
