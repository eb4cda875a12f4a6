"""Writers of published outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_weekly_csv(df: DataFrame, path: str, order: list, season: str = "season",
                     week: str = "week") -> DataFrame:
    """One CSV folder per (season, week), rows in ``order``; returns rows written per week.

    Rows are dealt by ranges of week and order, so a large week spans several
    files whose names keep the order.  The sort leads with the folder columns,
    so the writer adds no sort of its own.  Dynamic partition overwrite replaces
    only the weeks being written; a week without rows gets no folder.  ``season`` and ``week`` must be real columns:
    Spark drops constants from a sort, and the writer would then sort anew.
    """
    out = (df.withColumn("pick_season", F.col(season)).withColumn("pick_week", F.col(week))
             .repartitionByRange("pick_season", "pick_week", *order)
             .sortWithinPartitions("pick_season", "pick_week", *order))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("header", True).partitionBy("pick_season", "pick_week").csv(path))
    schema = out.schema  # given, as there is none to infer when no week has rows
    written = df.sparkSession.read.option("header", True).schema(schema).csv(path)
    weeks = df.select(F.col(season).alias("pick_season"), F.col(week).alias("pick_week")).distinct()
    return (written.join(weeks, ["pick_season", "pick_week"], "left_semi")
                   .groupBy(F.col("pick_season").cast("int").alias("season"),
                            F.col("pick_week").cast("int").alias("week"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))
