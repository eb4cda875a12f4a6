"""Lazily defined inputs and shared derived frames of one job run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import plays as P
from gridcast.operators import quarterback as QB
from gridcast.operators import schedule as S
from gridcast.sources import tables


class Feeds:
    """The five feeds in ``folder`` plus the cleaned frames most jobs start from.

    Everything here is a lazy plan; nothing is computed until a job acts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def plays_raw(self) -> DataFrame:
        return tables.plays(self.spark, self.folder)

    @cached_property
    def schedules(self) -> DataFrame:
        return tables.schedules(self.spark, self.folder)

    @cached_property
    def injuries(self) -> DataFrame:
        return tables.injuries(self.spark, self.folder)

    @cached_property
    def teams(self) -> DataFrame:
        return tables.teams(self.spark, self.folder)

    @cached_property
    def odds_events(self) -> DataFrame:
        return tables.odds_events(self.spark, self.folder)

    @cached_property
    def plays(self) -> DataFrame:
        """Unique plays with canonical team codes."""
        return P.clean_plays(self.plays_raw, self.teams)

    def plays_where(self, condition: Column) -> DataFrame:
        """Unique, canonical plays that meet a condition.

        Repeated deliveries are identical copies, so the filter runs in the reader, before the
        shuffle that removes copies.
        """
        return P.clean_plays(self.plays_raw.where(condition), self.teams)

    @cached_property
    def scrimmage(self) -> DataFrame:
        """Scrimmage plays with their indicators and play clock."""
        plays = self.plays_where(F.col("play_type").isin("pass", "run") & P.is_scrimmage())
        return P.play_flags(plays, P.lacks_wp(self.plays_raw))

    @cached_property
    def scrimmage_and_kicks(self) -> DataFrame:
        """Scrimmage and kicking plays with their indicators; ``kept`` marks the former."""
        plays = self.plays_where(F.col("play_type").isin("pass", "run", *P.SPECIAL_TEAMS_TYPES))
        return P.play_flags(plays, P.lacks_wp(self.plays_raw))

    @cached_property
    def passer_weeks(self) -> DataFrame:
        """Weekly statistics of every passer."""
        passed = F.col("passer_player_id").isNotNull() & F.col("posteam").isNotNull()
        return QB.qb_week_stats(self.plays_where(passed), QB.lacks_dropbacks(self.plays_raw))

    @cached_property
    def games_all(self) -> DataFrame:
        """Latest schedule version of every game, canonical codes, all game types."""
        return S.canonical_games(self.schedules, self.teams)

    @cached_property
    def games_reg(self) -> DataFrame:
        return self.games_all.where(F.col("game_type") == "REG")

    @cached_property
    def latest_schedule(self) -> DataFrame:
        """Latest schedule version of every game, codes as published."""
        return S.keep_last(self.schedules)
