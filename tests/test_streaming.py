"""Streaming jobs: restart from the checkpoint, replays, late data; result equals the batch job."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from gridcast.operators import plays as P
from gridcast.operators.market import flatten_odds
from gridcast.sources import tables
from gridcast.streaming import jobs


def _split_feed(spark, src_folder, name, dst_folder, parts, order_col):
    """Write the feed as ``parts`` files ordered by ``order_col`` (later rows arrive later)."""
    df = spark.read.parquet(f"{src_folder}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        path = f"{dst_folder}/_stage_{name}_{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
    return [f"{dst_folder}/_stage_{name}_{i}" for i in range(1, parts + 1)]


def _deliver(staged_dir, folder, name, index):
    """Move one staged delivery into the watched folder as a single parquet file."""
    part = next(f for f in os.listdir(staged_dir) if f.endswith(".parquet"))
    shutil.copy(os.path.join(staged_dir, part), os.path.join(folder, f"{name}_{index:03d}.parquet"))


def test_final_scores_survive_restart_and_replays(spark, sf001, scratch):
    watched = os.path.join(scratch, "in")
    os.makedirs(watched)
    staged = _split_feed(spark, sf001, "plays", scratch, 3, F.col("play_id").desc())
    state = os.path.join(scratch, "state")
    _deliver(staged[0], watched, "plays", 1)
    jobs.stream_final_scores(spark, watched, state_dir=state, files_per_trigger=1)
    _deliver(staged[1], watched, "plays", 2)
    _deliver(staged[2], watched, "plays", 3)
    _deliver(staged[0], watched, "plays", 4)  # the first delivery arrives again
    got = jobs.stream_final_scores(spark, watched, state_dir=state, files_per_trigger=1)
    want = P.final_scores(tables.plays(spark, sf001))
    assert_same_rows(got.toPandas(), want.toPandas())


def test_latest_odds_ignores_older_pull_arriving_late(spark, sf001, scratch):
    watched = os.path.join(scratch, "in")
    os.makedirs(watched)
    staged = _split_feed(spark, sf001, "odds_events", scratch, 2, F.col("pulled_at").desc())
    state = os.path.join(scratch, "state")
    for i, s in enumerate(staged, start=1):
        _deliver(s, watched, "odds_events", i)
        got = jobs.stream_latest_odds(spark, watched, state_dir=state)
    want = flatten_odds(tables.odds_events(spark, sf001))
    assert_same_rows(got.toPandas(), want.toPandas())


def test_injury_counts_stream_equals_batch(spark, sf001, scratch):
    from gridcast.operators.injuries import injury_counts
    watched = os.path.join(scratch, "in")
    os.makedirs(watched)
    staged = _split_feed(spark, sf001, "injuries", scratch, 2, F.col("report_date"))
    for i, s in enumerate(staged + staged[:1], start=1):
        _deliver(s, watched, "injuries", i)
    shutil.copy(f"{sf001}/teams.parquet", os.path.join(watched, "teams.parquet"))
    got = jobs.stream_injury_counts(spark, watched, state_dir=os.path.join(scratch, "state"))
    want = injury_counts(tables.injuries(spark, sf001), tables.teams(spark, sf001))
    assert_same_rows(got.toPandas(), want.toPandas())
