"""Readers for the landed feeds in a folder of Parquet tables.

``folder`` holds one ``<name>.parquet`` per feed.  Readers apply the declared
schema (absent optional columns become null) and turn floating NaN into null,
so every later comparison and aggregate sees SQL null semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.schemas import DECLARED


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column, in one projection."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one feed at ``path`` with its declared schema, NaN as null."""
    return nan_to_null(spark.read.schema(DECLARED[name]).parquet(path))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_declared(spark, table_path(folder, name), name)


def plays(spark: SparkSession, folder: str, seasons: list[int] | None = None) -> DataFrame:
    """The play feed, optionally limited to some seasons.

    The season filter sits directly on the scan, so it is pushed into the Parquet
    reader (and prunes partitions of a season-partitioned landed table).
    """
    df = read_feed(spark, folder, "plays")
    return df.where(F.col("season").isin(*seasons)) if seasons else df


def schedules(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "schedules")


def injuries(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "injuries")


def teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "teams")


def odds_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "odds_events")
