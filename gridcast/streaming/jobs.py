"""Incremental jobs over feeds read as streams.

Each job keeps its exact result as state (de-duplicated keys and running
aggregates), emits changed keys every micro-batch into a changelog, and can be
stopped and restarted from its checkpoint without counting anything twice.
The final table equals the batch job over all input received.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import ratio
from gridcast.operators import injuries as INJ
from gridcast.operators import market as M
from gridcast.operators.plays import is_scrimmage
from gridcast.operators.teams import canonicalize
from gridcast.session import output_dir
from gridcast.sources.tables import teams as read_teams
from gridcast.streaming.changelog import (latest_view, read_feed_stream, run_to_changelog,
                                          use_disk_backed_state)

FINAL_SCORE_COLUMNS = ["game_id", "final_home_score", "final_away_score", "n_plays"]
TEAM_WEEK_COLUMNS = ["season", "week", "team", "n_off_plays", "n_pass", "n_run", "pass_epa_sum",
                     "run_epa_sum", "succ_all", "ints", "sacks", "pass_epa_pp", "rush_epa_pp",
                     "off_sr"]
INJURY_COLUMNS = ["season", "week", "team", *[f"out_doubtful_{u.lower()}" for u in INJ.UNITS],
                  "out_doubtful_total"]


def final_scores_stream(plays: DataFrame) -> DataFrame:
    """Latest running score per side and distinct play count, per game, as a stream."""
    uniq = plays.dropDuplicates(["game_id", "play_id"])

    def last_score(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("play_id")))
    return uniq.groupBy("game_id").agg(last_score("total_home_score").alias("final_home_score"),
                                       last_score("total_away_score").alias("final_away_score"),
                                       F.count(F.lit(1)).alias("n_plays"))


def team_week_stream(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Offensive counters and rates of scrimmage plays per team-week, as a stream."""
    uniq = plays.dropDuplicates(["game_id", "play_id"]).where(is_scrimmage())
    uniq = canonicalize(uniq, ["posteam"], teams).where(F.col("posteam").isNotNull())
    is_pass = F.col("play_type") == "pass"
    is_run = F.col("play_type") == "run"
    agg = uniq.groupBy("season", "week", F.col("posteam").alias("team")).agg(
        F.count(F.lit(1)).alias("n_off_plays"),
        F.count_if(is_pass).alias("n_pass"),
        F.count_if(is_run).alias("n_run"),
        F.coalesce(F.sum(F.when(is_pass, F.col("epa"))), F.lit(0.0)).alias("pass_epa_sum"),
        F.coalesce(F.sum(F.when(is_run, F.col("epa"))), F.lit(0.0)).alias("run_epa_sum"),
        F.sum(F.coalesce(F.col("success"), F.lit(0.0))).alias("succ_all"),
        F.sum(F.coalesce(F.col("interception"), F.lit(0))).cast("long").alias("ints"),
        F.sum(F.coalesce(F.col("sack"), F.lit(0))).cast("long").alias("sacks"))
    return agg.select("*", ratio("pass_epa_sum", "n_pass").alias("pass_epa_pp"),
                      ratio("run_epa_sum", "n_run").alias("rush_epa_pp"),
                      ratio("succ_all", "n_off_plays").alias("off_sr"))


def latest_odds_stream(odds: DataFrame) -> DataFrame:
    """Newest flattened quote per fixture; an older pull arriving late never wins."""
    flat = M.flatten_fixtures(odds)
    fields = [c for c in M.FIXTURE_COLUMNS if c != "event_id"]
    agg = flat.groupBy("event_id").agg(
        F.max_by(F.struct(*fields), F.col("pulled_at")).alias("_q"))
    return agg.select("event_id", *[F.col(f"_q.{c}").alias(c) for c in fields])


def injury_counts_stream(reports: DataFrame, teams: DataFrame) -> DataFrame:
    """OUT/DOUBTFUL counts per team-week and unit, identical reports counted once."""
    uniq = canonicalize(reports.dropDuplicates(), ["team"], teams)
    return uniq.groupBy("season", "week", "team").agg(
        *INJ.count_columns("report_status", "position"))


def _run(spark: SparkSession, stream: DataFrame, job: str, keys: list[str], cols: list[str],
         state_dir: str | None) -> DataFrame:
    base = state_dir or output_dir(spark, "streams", job)
    run_to_changelog(stream, f"{base}/changelog", f"{base}/checkpoint", job)
    return latest_view(spark, f"{base}/changelog", keys, cols)


def stream_final_scores(spark: SparkSession, folder: str, state_dir: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    use_disk_backed_state(spark)
    plays = read_feed_stream(spark, folder, "plays", files_per_trigger)
    return _run(spark, final_scores_stream(plays), "final_scores", ["game_id"],
                FINAL_SCORE_COLUMNS, state_dir or _fresh(spark, "final_scores"))


def stream_team_week_stats(spark: SparkSession, folder: str, state_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    use_disk_backed_state(spark)
    plays = read_feed_stream(spark, folder, "plays", files_per_trigger)
    stream = team_week_stream(plays, read_teams(spark, folder))
    return _run(spark, stream, "team_week_stats", ["season", "week", "team"], TEAM_WEEK_COLUMNS,
                state_dir or _fresh(spark, "team_week_stats"))


def stream_latest_odds(spark: SparkSession, folder: str, state_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    use_disk_backed_state(spark)
    odds = read_feed_stream(spark, folder, "odds_events", files_per_trigger)
    return _run(spark, latest_odds_stream(odds), "latest_odds", ["event_id"], M.FIXTURE_COLUMNS,
                state_dir or _fresh(spark, "latest_odds"))


def stream_injury_counts(spark: SparkSession, folder: str, state_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    use_disk_backed_state(spark)
    reports = read_feed_stream(spark, folder, "injuries", files_per_trigger)
    stream = injury_counts_stream(reports, read_teams(spark, folder))
    return _run(spark, stream, "injury_counts", ["season", "week", "team"], INJURY_COLUMNS,
                state_dir or _fresh(spark, "injury_counts"))


def _fresh(spark: SparkSession, job: str) -> str:
    return output_dir(spark, "streams", f"{job}-{uuid.uuid4().hex[:12]}")
