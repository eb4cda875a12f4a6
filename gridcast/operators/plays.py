"""Play-level operators: de-duplication, scrimmage flags, play clock, final scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import flag, zero_if_null
from gridcast.functions.text import strip
from gridcast.operators.teams import canonicalize

SPECIAL_TEAMS_TYPES = ["punt", "kickoff", "field_goal", "extra_point"]


def unique_plays(plays: DataFrame) -> DataFrame:
    """One row per (game_id, play_id); repeated deliveries are identical copies.

    Plays are hash-partitioned by game once and sorted by play, so that copies are neighbours. Later
    per-game windows reuse both, so the raw feed crosses the network and is sorted a single time.
    """
    key = F.struct("play_id")
    before = F.lag(key).over(Window.partitionBy("game_id").orderBy("play_id"))
    return (plays.repartition("game_id").withColumn("_copy", before.eqNullSafe(key))
            .where(~F.col("_copy")).drop("_copy"))


def clean_plays(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Unique plays with canonical offence and defence codes."""
    return canonicalize(unique_plays(plays), ["posteam", "defteam"], teams)


def is_scrimmage() -> Column:
    """Pass and run plays that are not kneels, spikes or two-point tries."""
    return (F.coalesce(F.col("play_type").isin("pass", "run"), F.lit(False))
            & (zero_if_null("qb_kneel") == 0)
            & (zero_if_null("qb_spike") == 0)
            & (zero_if_null("two_point_attempt") == 0))


def scrimmage(plays: DataFrame) -> DataFrame:
    return plays.where(is_scrimmage())


def lacks_wp(plays: DataFrame) -> Column:
    """Whether no scrimmage play has a win probability, as a scalar subquery.

    Copies do not change the answer, so raw plays serve as well as unique ones.
    """
    kept = plays.where(F.col("play_type").isin("pass", "run") & is_scrimmage())
    return kept.select(F.count("wp") == 0).scalar()


def play_flags(plays: DataFrame, no_wp: Column | bool | None = None) -> DataFrame:
    """Every play with the per-play indicators the team-week statistics need.

    ``kept`` marks scrimmage plays; the scrimmage indicators, and ``play_sec``
    (clock used since the game's previous kept play), are meaningful on kept
    plays.  ``plays`` must be unique and canonical.  When no scrimmage play
    has a win probability, game state falls back to the score differential;
    ``no_wp`` answers that for all plays when
    ``plays`` are a slice of them.
    """
    kept = is_scrimmage()
    if no_wp is None:
        no_wp = lacks_wp(plays)
    elif isinstance(no_wp, bool):
        no_wp = F.lit(no_wp)
    sd0 = F.coalesce(F.col("score_differential"), F.lit(0.0))
    wp = F.col("wp")
    d3 = F.coalesce(F.col("down") == 3, F.lit(False))
    form = F.lower(F.col("offense_formation"))
    w = (Window.partitionBy("game_id").orderBy("play_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev_kept = F.last(F.when(kept, F.struct(F.col("game_seconds_remaining").alias("v"))),
                       ignorenulls=True).over(w)["v"]
    delta = (prev_kept - F.col("game_seconds_remaining")).cast("double")
    play_sec = F.when(kept, F.greatest(delta, F.lit(0.0)))  # 0 where nothing precedes, too
    return plays.select(
        "game_id", "play_id", "season", "week", "posteam", "defteam", "drive", "epa",
        "play_type", "kick_distance", "field_goal_result",
        kept.alias("kept"),
        flag(F.col("play_type") == "pass").alias("is_pass"),
        flag(F.col("play_type") == "run").alias("is_run"),
        flag((F.col("play_type") == "pass") & d3).alias("is_d3_pass"),
        flag((F.col("play_type") == "run") & d3).alias("is_d3_run"),
        flag((F.col("play_type") == "pass")
             & ((F.col("yards_gained") >= 20) | (F.col("air_yards") >= 20))).alias("exp_pass"),
        flag((F.col("play_type") == "run") & (F.col("yards_gained") >= 10)).alias("exp_run"),
        F.when(no_wp, flag(F.abs(sd0) <= 7)).otherwise(flag(wp.between(0.20, 0.80))).alias("close"),
        F.when(no_wp, flag(sd0 >= 14)).otherwise(flag(wp >= 0.90)).alias("lead"),
        flag(F.col("score_differential") <= -7).alias("trail"),
        F.coalesce(F.col("success"), F.lit(0.0)).alias("succ"),
        flag(strip("motion") != "").alias("has_motion"),
        flag(form.contains("shotgun")).alias("is_shotgun"),
        flag(form.contains("under center")).alias("is_under_center"),
        zero_if_null("fumble").alias("fumble"),
        zero_if_null("fumble_lost").alias("fumble_lost"),
        zero_if_null("interception").alias("interception"),
        zero_if_null("sack").alias("sack"),
        zero_if_null("qb_hit").alias("qb_hit"),
        zero_if_null("pressure").alias("pressure"),
        (zero_if_null("sack") + zero_if_null("qb_hit") + zero_if_null("pressure"))
        .alias("pressure_events"),
        play_sec.alias("play_sec"),
    )


def scrimmage_flags(plays: DataFrame) -> DataFrame:
    """Scrimmage plays only, with their indicators and play clock."""
    return play_flags(plays).where(F.col("kept"))


PLAY_INDICATOR_COLUMNS = [
    "game_id", "play_id", "season", "week", "posteam", "defteam", "drive", "epa",
    "is_pass", "is_run", "is_d3_pass", "is_d3_run", "exp_pass", "exp_run", "close",
    "lead", "trail", "succ", "has_motion", "is_shotgun", "is_under_center",
    "pressure_events"]


def final_scores(plays: DataFrame) -> DataFrame:
    """Last non-null running score per side (by play_id) and distinct play count."""
    def last_score(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("play_id")))
    return (plays.groupBy("game_id")
                 .agg(last_score("total_home_score").alias("final_home_score"),
                      last_score("total_away_score").alias("final_away_score"),
                      F.count_distinct("play_id").alias("n_plays")))


def situational_flags(plays: DataFrame) -> DataFrame:
    """Early down, red zone and touchdown flags; missing penalties as 0."""
    return plays.select(
        "game_id", "play_id",
        flag(F.col("down").isin(1, 2)).alias("is_early"),
        flag(F.col("yardline_100") <= 20).alias("is_rz"),
        flag((F.col("pass_touchdown") == 1) | (F.col("rush_touchdown") == 1)).alias("td"),
        zero_if_null("penalty").cast("int").alias("penalty"),
        F.coalesce(F.col("penalty_yards"), F.lit(0.0)).alias("penalty_yards"))
