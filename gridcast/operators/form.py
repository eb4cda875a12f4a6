"""Schedule-derived team form: win rates, rest days and travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import flag
from gridcast.operators.panel import keep_last_by, rolling_mean
from gridcast.operators.schedule import games_to_teams
from gridcast.operators.teams import attach_team_attrs


def win_rates(team_games: DataFrame) -> DataFrame:
    """Share of wins before each game: to date, last 4 (>= 2), last 8 (>= 3), trend.

    ``team_games`` is ``games_to_teams`` output.  Unplayed games have a null
    win: they occupy window rows but are skipped by the means.
    """
    w = Window.partitionBy("team").orderBy("season", "week")
    to_date = F.avg("win").over(w.rowsBetween(Window.unboundedPreceding, -1))
    l4 = rolling_mean("win", w, 4, 2)
    l8 = rolling_mean("win", w, 8, 3)
    return team_games.select("season", "week", "team",
                             to_date.alias("win_pct_to_date"), l4.alias("win_pct_l4"),
                             l8.alias("win_pct_l8"), (l4 - l8).alias("win_pct_trend"))


def rest_travel(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Rest days, short-week and bye flags, time-zone travel and road flag per team-week.

    ``games`` are canonical REG games.  Rest is measured between a team's
    consecutive dated games across seasons; a team-week with two games keeps
    the later one.
    """
    g = games.where(F.col("gameday").isNotNull())
    home_zone = attach_team_attrs(g.select("game_id", "home_team"), "home_team", teams,
                                  {"zone": "_home_zone"}).select("game_id", "_home_zone")
    sides = games_to_teams(g).join(home_zone, "game_id", "left")
    sides = attach_team_attrs(sides, "team", teams, {"zone": "_own_zone"})
    w = Window.partitionBy("team").orderBy("gameday", "season", "week")
    rest = F.datediff(F.col("gameday"), F.lag("gameday").over(w))
    tz = (F.coalesce(F.col("_home_zone"), F.lit(0)) - F.coalesce(F.col("_own_zone"), F.lit(0))).cast("int")
    per_game = sides.select(
        "season", "week", "team", "gameday",
        rest.cast("int").alias("rest_days"),
        tz.alias("tz_travel"),
        (1 - F.col("is_home")).cast("int").alias("is_road"))
    per_game = per_game.select(
        "season", "week", "team", "gameday", "rest_days",
        flag(F.col("rest_days") <= 4).alias("short_week"),
        flag(F.col("rest_days") >= 13).alias("bye_prev"),
        "tz_travel",
        flag(F.col("tz_travel") > 0).alias("east_travel"),
        flag(F.col("tz_travel") < 0).alias("west_travel"),
        "is_road")
    latest = keep_last_by(per_game, ["season", "week", "team"], ["gameday"])
    return latest.drop("gameday")
