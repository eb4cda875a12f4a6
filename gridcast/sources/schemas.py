"""Declared schemas of the input feeds.

Feeds are read with these schemas rather than inferred ones, so a missing
optional column arrives as null and downstream column lists stay fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
          "boolean": T.BooleanType(), "array<string>": T.ArrayType(T.StringType())}


def _struct(spec: str) -> T.StructType:
    """A flat schema from "name type, name type, ..." (no session needed at import)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


PLAYS = _struct(
    "game_id string, play_id bigint, league string, season int, week int, "
    "season_type string, game_date date, posteam string, defteam string, "
    "play_type string, epa double, success double, wp double, "
    "score_differential double, qtr int, time string, yrdln string, ydstogo int, "
    "down int, drive int, game_seconds_remaining int, yards_gained double, "
    "air_yards double, yardline_100 double, qb_kneel int, qb_spike int, "
    "two_point_attempt int, fumble int, fumble_lost int, interception int, "
    "sack int, qb_hit int, pressure int, offense_formation string, motion string, "
    "field_goal_result string, kick_distance double, passer_player_id string, "
    "passer_player_name string, rusher_player_id string, receiver_player_id string, "
    "qb_dropback int, first_down int, pass int, rush int, pass_touchdown int, "
    "rush_touchdown int, penalty int, penalty_yards double, total_home_score double, "
    "total_away_score double, play_desc string")

SCHEDULES = _struct(
    "game_id string, league string, season int, week int, game_type string, "
    "gameday date, weekday string, gametime string, home_team string, "
    "away_team string, home_score double, away_score double, roof string, "
    "surface string, temp double, wind double, home_qb_id string, away_qb_id string, "
    "home_qb_name string, away_qb_name string, home_coach string, away_coach string, "
    "home_rest int, away_rest int, div_game int, spread_line double, "
    "total_line double, home_moneyline double, away_moneyline double, "
    "game_weather string, stadium string, updated_at timestamp")

SCHEDULE_REQUIRED = ["game_id", "season", "week", "home_team", "away_team"]

INJURIES = _struct(
    "season int, week int, team string, player_id string, player_name string, "
    "position string, report_status string, practice_status string, report_date date")

TEAMS = _struct(
    "team_abbr string, team_name string, league string, time_zone string, "
    "high_altitude boolean, former_codes array<string>, relocated_season int")

ODDS_OUTCOME = _struct("name string, price double, point double")
ODDS_MARKET = T.StructType(_struct("key string, last_update string").fields
                           + [T.StructField("outcomes", T.ArrayType(ODDS_OUTCOME), True)])
ODDS_BOOKMAKER = T.StructType(_struct("key string, title string, last_update string").fields
                              + [T.StructField("markets", T.ArrayType(ODDS_MARKET), True)])

ODDS_EVENTS = T.StructType(
    _struct("event_id string, sport_key string, commence_time string, home_team string, "
            "away_team string, pulled_at timestamp").fields
    + [T.StructField("bookmakers", T.ArrayType(ODDS_BOOKMAKER), True)])

DECLARED = {
    "plays": PLAYS,
    "schedules": SCHEDULES,
    "injuries": INJURIES,
    "teams": TEAMS,
    "odds_events": ODDS_EVENTS,
}
