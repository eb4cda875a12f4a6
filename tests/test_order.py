"""Order property: shuffling and repartitioning the input rows never changes a result."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from gridcast.plans import games, market_jobs, team_features

FEEDS = ["teams", "schedules", "plays", "injuries", "odds_events"]


def test_results_ignore_input_order(spark, odd, scratch):
    shuffled = os.path.join(scratch, "shuffled")
    for name in FEEDS:
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        df.orderBy(F.rand(11)).repartition(5).write.parquet(f"{shuffled}/{name}.parquet")
    for job in (games.games_core, team_features.team_week_stats, team_features.qb_form_and_flags,
                team_features.lagged_form, market_jobs.flatten_odds, market_jobs.match_odds):
        assert_same_rows(job(spark, shuffled).toPandas(), job(spark, odd).toPandas(), tol=1e-9)
