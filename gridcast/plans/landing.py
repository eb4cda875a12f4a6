"""Landing jobs over a folder of raw feeds."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.run import Run
from gridcast.session import output_dir
from gridcast.sources import ingest as I
from gridcast.sources.tables import table_path


def ingest_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean play table partitioned by season; orphan plays quarantined.

    Each feed folder lands in a stable place of its own, so a second run replaces its seasons.
    """
    f = Run(spark, folder, "ingest_plays").feeds
    feed = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return I.ingest_plays_to(spark, table_path(folder, "plays"), f.schedules, f.teams,
                             output_dir(spark, "landed", feed))


def ingest_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every game, canonical codes; raw feed snapshotted first."""
    run = Run(spark, folder, "ingest_schedules")
    raw = spark.read.parquet(table_path(folder, "schedules"))
    I.require(raw, I.SCHEDULE_REQUIRED)
    snap = raw.withColumn("snapshot_at", F.current_timestamp())
    snap.write.mode("append").parquet(f"{run.dir}/raw_snapshots/schedules")
    landed = I.land_schedules(raw, run.feeds.teams)
    I.write_partitions(landed, f"{run.dir}/schedules", ["season"])
    return spark.read.parquet(f"{run.dir}/schedules").select(*I.INGESTED_SCHEDULE_COLUMNS)


def ingest_injuries(spark: SparkSession, folder: str, season_paths: list[str] | None = None) -> DataFrame:
    """Injury reports in one declared schema; unreadable season inputs are skipped and reported.

    Each season of a partitioned table is an input of its own.
    """
    run = Run(spark, folder, "ingest_injuries")
    paths = season_paths or I.season_inputs(spark, table_path(folder, "injuries"))
    raw, skipped = I.read_tolerant(spark, paths)
    if skipped:
        spark.createDataFrame([(p,) for p in skipped], "path string") \
             .write.mode("overwrite").json(f"{run.dir}/skipped_inputs")
    landed = I.land_injuries(raw, run.feeds.teams, spark)
    if raw is None:
        return landed
    I.write_partitions(landed, f"{run.dir}/injuries", ["season"])
    return spark.read.parquet(f"{run.dir}/injuries").select(*I.INGESTED_INJURY_COLUMNS)
