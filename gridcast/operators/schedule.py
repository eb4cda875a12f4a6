"""Game-level operators over the schedule feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numeric import flag
from gridcast.functions.probability import american_to_prob, spread_prob
from gridcast.functions.text import contains_any, strip, strip_lower
from gridcast.operators.teams import attach_team_attrs, canonicalize

ROOF_CATEGORIES = ["outdoors", "dome", "closed", "open", "UNK"]
SURFACE_CATEGORIES = ["grass", "fieldturf", "a_turf", "sportturf", "matrixturf", "UNK"]

# Substrings of a forecast that mean rain-like or snow-like weather.
PRECIP_WORDS = ["rain", "shower", "drizzle", "storm", "precip"]
SNOW_WORDS = ["snow", "sleet", "flurr", "blizzard", "hail"]


def keep_last(df: DataFrame, key: str = "game_id", order: str = "updated_at") -> DataFrame:
    """Latest version per key.

    A grouped ``max_by`` over the whole row: it combines map-side, so only one
    candidate per key and partition crosses the shuffle, and no sort is needed.
    """
    cols = df.columns
    return (df.groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
              .select("_r.*"))


def canonical_games(schedules: DataFrame, teams: DataFrame, game_type: str | None = None) -> DataFrame:
    """keep_last versions with canonical home and away codes, optionally one game type."""
    games = keep_last(schedules)
    if game_type is not None:
        games = games.where(F.col("game_type") == game_type)
    return canonicalize(games, ["home_team", "away_team"], teams)


def outcome_columns(home: str = "home_score", away: str = "away_score",
                    tie_value: float | None = 0.5) -> dict:
    """y_home, margin and total_points expressions; null when unplayed."""
    h, a = F.col(home), F.col(away)
    played = h.isNotNull() & a.isNotNull()
    y = (F.when(~played, F.lit(None).cast("double"))
          .when(h > a, 1.0).when(h < a, 0.0)
          .otherwise(F.lit(tie_value).cast("double")))
    return {"y_home": y,
            "margin": F.when(played, h - a),
            "total_points": F.when(played, h + a)}


def label_outcomes(df: DataFrame, tie_mode: str = "half") -> DataFrame:
    """Label games: 'half' scores ties 0.5, 'drop' removes played ties."""
    out = df.select("*", *[e.alias(n) for n, e in outcome_columns().items()])
    if tie_mode == "drop":
        out = out.where(~F.coalesce(F.col("home_score") == F.col("away_score"), F.lit(False)))
        out = out.withColumn("y_home", F.when(F.col("y_home") == 0.5, None).otherwise(F.col("y_home")))
    return out


def kick_hour(gametime: str = "gametime"):
    return F.substring_index(strip(gametime), ":", 1).try_cast("int")


def game_context_columns() -> dict:
    kh = kick_hour()
    return {
        "rest_diff": (F.coalesce(F.col("home_rest"), F.lit(0))
                      - F.coalesce(F.col("away_rest"), F.lit(0))).cast("int"),
        "is_div": F.coalesce(F.col("div_game"), F.lit(0)).cast("int"),
        "kick_hour": kh,
        "is_prime": flag(kh.isin(20, 21)),
    }


def game_context(df: DataFrame) -> DataFrame:
    """Rest difference, division flag, kick-off hour and prime-time flag, per row."""
    return df.select("*", *[e.alias(n) for n, e in game_context_columns().items()])


def median_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with the exact median of the column over ``df``.

    The medians are one-row scalar subqueries: computed once and inlined into
    the projection, with no join against the table.
    """
    meds = {c: df.select(F.median(c)).scalar() for c in cols}
    out = df.select("*", *[meds[c].alias(f"{c}_median") for c in cols])
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"{c}_median")))
    return out


def one_hot(df: DataFrame, col: str, categories: list[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 column per fixed category; null or empty text is 'UNK'."""
    prefix = prefix or col
    clean = strip_lower(col)
    clean = F.when(clean.isNull() | (clean == ""), F.lit("UNK")).otherwise(clean)
    return df.select("*", *[flag(clean == c).alias(f"{prefix}_{c}") for c in categories])


def one_hot_roof_surface(df: DataFrame) -> DataFrame:
    return one_hot(one_hot(df, "roof", ROOF_CATEGORIES), "surface", SURFACE_CATEGORIES)


def weather_flags(df: DataFrame, teams: DataFrame, weather_col: str = "game_weather") -> DataFrame:
    """precip and snow from forecast text; altitude_flag from the home club."""
    out = attach_team_attrs(df, "home_team", teams, {"high_altitude": "_home_alt"})
    return (out.withColumn("precip", contains_any(weather_col, PRECIP_WORDS))
               .withColumn("snow", contains_any(weather_col, SNOW_WORDS))
               .withColumn("altitude_flag", F.coalesce(F.col("_home_alt"), F.lit(0)).cast("int"))
               .drop("_home_alt"))


def travel_flags(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Time-zone travel of the away side: home zone minus away zone."""
    out = attach_team_attrs(df, "home_team", teams, {"zone": "_hz"})
    out = attach_team_attrs(out, "away_team", teams, {"zone": "_az"})
    tz = (F.coalesce(F.col("_hz"), F.lit(0)) - F.coalesce(F.col("_az"), F.lit(0))).cast("int")
    return (out.withColumn("tz_travel_away", tz)
               .withColumn("east_travel_away", flag(tz > 0))
               .withColumn("west_travel_away", flag(tz < 0))
               .drop("_hz", "_az"))


def games_to_teams(df: DataFrame) -> DataFrame:
    """Two rows per game, one per side, with opponent, side and result."""
    def side(team, opp, is_home, ts, os):
        return F.struct(F.col(team).alias("team"), F.col(opp).alias("opp"),
                        F.lit(is_home).alias("is_home"),
                        F.col(ts).alias("team_score"), F.col(os).alias("opp_score"))
    sides = F.array(side("home_team", "away_team", 1, "home_score", "away_score"),
                    side("away_team", "home_team", 0, "away_score", "home_score"))
    out = df.select("game_id", "season", "week", "game_type", "gameday",
                    F.inline(sides))
    win = (F.when(F.col("team_score").isNull() | F.col("opp_score").isNull(), F.lit(None))
            .when(F.col("team_score") > F.col("opp_score"), 1).otherwise(0)).cast("int")
    return out.select("game_id", "team", "opp", "is_home", "season", "week", "game_type",
                      "gameday", "team_score", "opp_score", win.alias("win"))


def market_probability(df: DataFrame) -> DataFrame:
    """Home-win probability from moneylines, else from the spread."""
    ih, ia = american_to_prob("home_moneyline"), american_to_prob("away_moneyline")
    out = df.select("*", ih.alias("imp_home"), ia.alias("imp_away"))
    both = F.col("imp_home").isNotNull() & F.col("imp_away").isNotNull()
    p = (F.when(both, F.col("imp_home") / (F.col("imp_home") + F.col("imp_away")))
          .when(F.col("spread_line").isNotNull(), spread_prob("spread_line")))
    src = (F.when(both, F.lit("moneyline"))
            .when(F.col("spread_line").isNotNull(), F.lit("spread")))
    return out.select("*", p.alias("p_market"), src.alias("source"))
