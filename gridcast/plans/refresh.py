"""Incremental refresh of the stored game, team-week and injury tables.

A store folder holds:

- ``landing/<feed>/increment=<id>``: the raw rows of each increment, written
  with partition overwrite, so landing the same increment twice keeps one copy;
- ``tables/team_week_stats`` and ``tables/injury_counts``: partitioned by
  (season, week); an increment rewrites only the weeks it touches, recomputed
  from every landed row of those weeks;
- ``tables/final_scores``: partitioned the same way, feeding the game table;
- ``tables/games_core/version=<id>``: the game table after increment ``id``;
  its median fills and vocabularies are global, so each version is rebuilt
  from the landed schedules and stored final scores;
- ``commits/increment=<id>``: written last; readers use the newest committed
  version.  A stop part-way leaves the previous version current, and rerunning
  the increment redoes every step with identical results.
"""

from __future__ import annotations

import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import injuries as INJ
from gridcast.operators import plays as P
from gridcast.operators import team_week as TWK
from gridcast.plans.feeds import Feeds
from gridcast.plans.games import build_games_core
from gridcast.plans.run import Run
from gridcast.sources.ingest import write_partitions
from gridcast.sources.schemas import DECLARED
from gridcast.sources.tables import nan_to_null, table_path

FEEDS = ["schedules", "plays", "injuries"]
WEEK = ["season", "week"]


class StoreFeeds(Feeds):
    """Feeds read from the landing area of a store (all increments so far)."""

    def __init__(self, spark: SparkSession, store: str, teams_folder: str):
        super().__init__(spark, teams_folder)
        self.store = store

    def _landed(self, name: str) -> DataFrame:
        df = self.spark.read.schema(DECLARED[name]).parquet(f"{self.store}/landing/{name}")
        return nan_to_null(df.select(*[f.name for f in DECLARED[name].fields]))

    @cached_property
    def plays_raw(self) -> DataFrame:
        return self._landed("plays")

    @cached_property
    def schedules(self) -> DataFrame:
        return self._landed("schedules")

    @cached_property
    def injuries(self) -> DataFrame:
        return self._landed("injuries")


class StoreRun(Run):
    def __init__(self, spark: SparkSession, store: str, teams_folder: str, increment: int):
        super().__init__(spark, None, f"refresh-{increment}")
        self.feeds = StoreFeeds(spark, store, teams_folder)
        self._dir = f"{store}/work/increment={increment}"


def land(spark: SparkSession, store: str, increment: int, increment_folder: str) -> dict[str, DataFrame]:
    """Copy each feed of the increment into the landing area (idempotent per increment)."""
    out = {}
    for name in FEEDS:
        src = spark.read.schema(DECLARED[name]).parquet(table_path(increment_folder, name))
        write_partitions(src.withColumn("increment", F.lit(increment)),
                         f"{store}/landing/{name}", ["increment"])
        out[name] = src
    return out


def affected_weeks(new: dict[str, DataFrame]) -> DataFrame:
    return (new["plays"].select(*WEEK).unionByName(new["injuries"].select(*WEEK))
                        .unionByName(new["schedules"].select(*WEEK)).distinct())


def plays_of_weeks(plays: DataFrame, weeks: DataFrame) -> DataFrame:
    """The plays of some weeks, each left where it is.

    The few weeks go to every task. A join by shuffle would gather all plays of a week in one.
    """
    return plays.join(F.broadcast(weeks), WEEK, "left_semi")


def apply_increment(spark: SparkSession, store: str, increment: int, increment_folder: str,
                    teams_folder: str) -> DataFrame:
    """Land one increment and bring every stored table up to date; returns games_core."""
    new = land(spark, store, increment, increment_folder)
    run = StoreRun(spark, store, teams_folder, increment)
    f = run.feeds
    no_wp = bool(f.plays_raw.where(P.is_scrimmage()).select(F.count("wp") == 0).first()[0])
    if no_wp != previous_no_wp(spark, store):
        # the game-state rule is global: when it flips, every stored week is rebuilt
        weeks = run.stage(f.plays_raw.select(*WEEK).unionByName(f.injuries.select(*WEEK))
                          .distinct(), "affected_weeks")
    else:
        weeks = run.stage(affected_weeks(new), "affected_weeks")

    # before copies are removed, which takes a shuffle: only the weeks at hand need to cross the network
    touched = plays_of_weeks(f.plays_raw, weeks)
    stats = TWK.team_week_stats(P.play_flags(P.clean_plays(touched, f.teams), no_wp=no_wp), "posteam")
    write_partitions(stats, f"{store}/tables/team_week_stats", WEEK)

    reports = f.injuries.join(weeks, WEEK, "left_semi")
    write_partitions(INJ.injury_counts(reports, f.teams), f"{store}/tables/injury_counts", WEEK)

    week_of_game = touched.select("game_id", *WEEK).distinct()
    finals = P.final_scores(f.plays_raw.join(week_of_game.select("game_id"), "game_id", "left_semi"))
    write_partitions(finals.join(week_of_game, "game_id"), f"{store}/tables/final_scores", WEEK)

    final = spark.read.parquet(f"{store}/tables/final_scores")
    core, _ = build_games_core(run, final=final)
    core.write.mode("overwrite").parquet(f"{store}/tables/games_core/version={increment}")
    spark.createDataFrame([(time.time_ns(), no_wp)], "committed_at long, no_wp boolean") \
        .withColumn("increment", F.lit(increment)) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("increment").parquet(f"{store}/commits")
    return current_games_core(spark, store)


def previous_no_wp(spark: SparkSession, store: str) -> bool | None:
    try:
        commits = spark.read.parquet(f"{store}/commits")
    except Exception:  # no commit yet
        return None
    row = commits.orderBy(F.col("committed_at").desc()).select("no_wp").first()
    return None if row is None else bool(row[0])


def current_version(spark: SparkSession, store: str) -> int | None:
    """The increment committed last, which may be an older one that arrived again with corrections."""
    return spark.read.parquet(f"{store}/commits").agg(F.max_by("increment", "committed_at")).first()[0]


def current_games_core(spark: SparkSession, store: str) -> DataFrame:
    version = current_version(spark, store)
    return spark.read.parquet(f"{store}/tables/games_core/version={version}")


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store}/tables/{name}")
