"""Point-in-time property: changing plays of week t or later never changes
a pre-game feature of week t or earlier."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from gridcast.plans.run import Run
from gridcast.plans.team_features import FORM_COLUMNS, form_arrays

SEASON, WEEK = 2024, 4


def _perturbed_copy(spark, src, dst):
    for name in ("teams", "schedules", "injuries", "odds_events"):
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.parquet(f"{dst}/{name}.parquet")
    plays = spark.read.parquet(f"{src}/plays.parquet")
    late = (F.col("season") > SEASON) | ((F.col("season") == SEASON) & (F.col("week") >= WEEK))
    # made-up change to later plays: different value, success and clock
    changed = (plays.withColumn("epa", F.when(late, F.col("epa") * 3 + 1).otherwise(F.col("epa")))
                    .withColumn("success", F.when(late, 1 - F.col("success")).otherwise(F.col("success")))
                    .withColumn("game_seconds_remaining",
                                F.when(late, F.col("game_seconds_remaining") - 7)
                                .otherwise(F.col("game_seconds_remaining"))))
    changed.coalesce(1).write.parquet(f"{dst}/plays.parquet")


def _features(spark, folder, job):
    out = form_arrays(Run(spark, folder, job), FORM_COLUMNS)
    early = (F.col("season") < SEASON) | ((F.col("season") == SEASON) & (F.col("week") <= WEEK))
    return out.where(early)


def test_team_week_features_are_pre_game(spark, sf001, scratch):
    dst = os.path.join(scratch, "perturbed")
    _perturbed_copy(spark, sf001, dst)
    before = _features(spark, sf001, "leak-a").toPandas()
    after = _features(spark, dst, "leak-b").toPandas()
    assert len(before) > 0
    assert_same_rows(after, before, tol=1e-12)
