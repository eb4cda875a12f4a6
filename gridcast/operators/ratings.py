"""Opponent-adjusted ratings: regularised least squares over who played whom."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 200.0
# Largest error of a rating, in EPA per play.
ACCURACY = 1e-9


def solve_ratings(offence: np.ndarray, defence: np.ndarray, plays: np.ndarray, total: np.ndarray, teams: int,
                  penalty: float = PENALTY, accuracy: float = ACCURACY) -> tuple[np.ndarray, np.ndarray]:
    """Offence and defence ratings that explain the EPA of all pairs of teams.

    Pair i is `plays[i]` plays of team `offence[i]` against team `defence[i]`, with `total[i]` EPA in
    all. Conjugate gradients need the pairs only, never a matrix of all teams.
    """
    def by_team(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(offence, values, teams), np.bincount(defence, values, teams)])

    found = np.zeros(2 * teams)
    rest = by_team(total - plays * (total.sum() / max(1.0, plays.sum())))
    step = rest.copy()
    # The smallest eigenvalue is at least the penalty, which turns the residual into a bound on the error.
    while np.sqrt(rest @ rest) > penalty * accuracy:
        pushed = by_team(plays * (step[offence] + step[teams + defence])) + penalty * step
        length = (rest @ rest) / (step @ pushed)
        found += length * step
        after = rest - length * pushed
        step = after + (after @ after) / (rest @ rest) * step
        rest = after
    return found[:teams], found[teams:]


def weekly_ratings(plays: DataFrame, weeks: DataFrame) -> DataFrame:
    """(league, season, week, team, off, def) for every week of `weeks`, from plays of earlier weeks.

    `plays` has league, season, week, posteam, defteam and epa; rows that lack one of the last three
    do not count. Plays are summed for each pair of teams and week before they meet, so one task
    holds about two rows for each game of a league's season. Teams without plays have no row.
    """
    whole = F.col("epa").isNotNull() & F.col("posteam").isNotNull() & F.col("defteam").isNotNull()
    season = ["league", "season"]
    pairs = (plays.where(whole).groupBy(*season, "week", "posteam", "defteam")
             .agg(F.count("*").cast("double").alias("plays"), F.sum("epa").alias("total")))

    def rate(pairs: pd.DataFrame, weeks: pd.DataFrame) -> pd.DataFrame:
        out = []
        pairs = pairs.sort_values(["week", "posteam", "defteam"])
        for week in sorted(weeks["week"].unique()):
            earlier = pairs[pairs["week"] < week]
            if len(earlier):
                codes, teams = pd.factorize(np.concatenate([earlier["posteam"], earlier["defteam"]]))
                off, dfn = solve_ratings(codes[: len(earlier)], codes[len(earlier):], earlier["plays"].to_numpy(),
                                         earlier["total"].to_numpy(), len(teams))
                out.append(pd.DataFrame({"league": earlier["league"].iloc[0], "season": earlier["season"].iloc[0],
                                         "week": week, "team": teams, "off": off, "def": dfn}))
        return pd.concat(out) if out else pd.DataFrame(columns=["league", "season", "week", "team", "off", "def"])

    return (pairs.groupBy(*season).cogroup(weeks.select(*season, "week").distinct().groupBy(*season))
            .applyInPandas(rate, "league string, season int, week int, team string, off double, def double"))


def game_ratings(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """The ratings of both sides of each game and the edge of the home side; unrated teams have 0."""
    out = games.select("game_id", "league", "season", "week", "home_team", "away_team")
    for side in ("home", "away"):
        own = ratings.select("league", "season", "week", F.col("team").alias(f"{side}_team"),
                             F.col("off").alias(f"{side}_off"), F.col("def").alias(f"{side}_def"))
        out = out.join(own, ["league", "season", "week", f"{side}_team"], "left")
    names = ["home_off", "home_def", "away_off", "away_def"]
    edge = (F.col("home_off") + F.col("away_def")) - (F.col("away_off") + F.col("home_def"))
    return out.select("game_id", *names).fillna(0.0, names).withColumn("rating_edge", edge)
