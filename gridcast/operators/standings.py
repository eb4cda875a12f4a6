"""Final standings of a season, simulated from the win probabilities of its open games."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Seasons drawn for each league. The share of one team then has a standard error below 0.0036.
RUNS = 20_000
_RUNS_PER_TASK = 2_500


def top_shares(games: DataFrame, runs: int = RUNS) -> DataFrame:
    """(league, team, share): how often a team ends with the most wins, ties at the top shared.

    `games` has game_id, league, home_team, away_team and p_home, which is 1 or 0 for a played game.
    Both teams of a game take their results from one draw. Draws depend on the league alone, so runs
    repeat. Several tasks share a league; each holds its games once. Teams never on top have no row.
    """
    parts = -(-runs // _RUNS_PER_TASK)

    def play(key: tuple, games: pd.DataFrame) -> pd.DataFrame:
        league, part = key
        games = games.sort_values("game_id")
        codes, teams = pd.factorize(np.concatenate([games["home_team"], games["away_team"]]), sort=True)
        home, away = codes[: len(games)], codes[len(games):]
        chance = games["p_home"].to_numpy()
        open_games = (chance > 0) & (chance < 1)
        settled = np.bincount(np.where(chance >= 1, home, away)[~open_games], minlength=len(teams))
        home, away, chance = home[open_games], away[open_games], chance[open_games]
        random = np.random.default_rng([crc32(str(league).encode()), part])
        share = np.zeros(len(teams))
        drawn = min(_RUNS_PER_TASK, runs - part * _RUNS_PER_TASK)
        for _ in range(drawn):
            wins = settled + np.bincount(np.where(random.random(len(chance)) < chance, home, away), minlength=len(teams))
            top = wins == wins.max()
            share[top] += 1 / top.sum()
        return pd.DataFrame({"league": league, "team": teams, "share": share / runs})[share > 0]

    dealt = games.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (dealt.groupBy("league", "part").applyInPandas(play, "league string, team string, share double")
            .groupBy("league", "team").agg(F.sum("share").alias("share")))


def outlook(games: DataFrame, runs: int = RUNS) -> DataFrame:
    """Wins, losses, open games, expected final wins and share of the best record of every team.

    `games` has game_id, league, home_team, away_team, y_home (null while open) and p_home_model.
    """
    games = games.withColumn("p_home", F.coalesce("y_home", "p_home_model"))

    def side(team: str, won, chance) -> F.Column:
        return F.struct(F.col(team).alias("team"), won.alias("won"), chance.alias("chance"))

    sides = F.inline(F.array(side("home_team", F.col("y_home"), F.col("p_home")),
                             side("away_team", 1 - F.col("y_home"), 1 - F.col("p_home"))))
    teams = games.select("league", sides).groupBy("league", "team").agg(
        F.count_if(F.col("won") == 1).alias("wins"), F.count_if(F.col("won") == 0).alias("losses"),
        F.count_if(F.col("won").isNull()).alias("games_left"), F.sum("chance").alias("expected_wins"))
    return (teams.join(top_shares(games, runs), ["league", "team"], "left")
            .select("league", "team", "wins", "losses", "games_left", "expected_wins",
                    F.coalesce("share", F.lit(0.0)).alias("best_record_share")))
