"""Club directory lookups: canonical codes, leagues, time zones, altitude."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import normalise_name, strip_upper

# Home time zones as hours relative to Eastern time.
ZONE_OFFSETS = {"ET": 0, "CT": -1, "MT": -2, "PT": -3}


def alias_table(teams: DataFrame) -> DataFrame:
    """Former code -> current code, one row per former code.

    Grouping guarantees at most one match per code, so joining it never
    multiplies rows of the (large) table it is joined to.
    """
    return (teams
            .select(F.explode("former_codes").alias("code"), "team_abbr")
            .select(strip_upper("code").alias("_alias_code"),
                    F.col("team_abbr").alias("_alias_to"))
            .where(F.col("_alias_code").isNotNull())
            .groupBy("_alias_code")
            .agg(F.min("_alias_to").alias("_alias_to")))


def canonicalize(df: DataFrame, cols: list[str], teams: DataFrame) -> DataFrame:
    """Rewrite code columns to the club's current code.

    A code is trimmed of all white space and upper-cased; a former code maps to
    its club's ``team_abbr``; anything else passes through unchanged.  The alias
    table is a grouped aggregate of the small club directory, so the planner
    broadcasts it and the join stays a narrow map-side lookup.
    """
    aliases = alias_table(teams)
    for c in cols:
        code, target = f"_ac_{c}", f"_at_{c}"
        lookup = aliases.select(F.col("_alias_code").alias(code),
                                F.col("_alias_to").alias(target))
        df = (df.withColumn(c, strip_upper(c))
                .join(lookup, F.col(c) == F.col(code), "left")
                .withColumn(c, F.coalesce(F.col(target), F.col(c)))
                .drop(code, target))
    return df


def team_lookup(teams: DataFrame) -> DataFrame:
    """One row per club: league, zone offset, altitude flag and name key."""
    zone = F.create_map(*[x for k, v in ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(v))])
    return (teams
            .groupBy("team_abbr")
            .agg(F.first("league").alias("league"),
                 F.first("time_zone").alias("time_zone"),
                 F.max(F.col("high_altitude").cast("int")).alias("high_altitude"),
                 F.first("team_name").alias("team_name"))
            .select("team_abbr", "league", "high_altitude", "team_name",
                    F.coalesce(F.try_element_at(zone, strip_upper("time_zone")), F.lit(0))
                    .alias("zone"),
                    normalise_name("team_name").alias("name_key")))


def attach_team_attrs(df: DataFrame, team_col: str, teams: DataFrame,
                      attrs: dict[str, str]) -> DataFrame:
    """Left-join club attributes (``attrs`` maps lookup column -> output name)."""
    lk = team_lookup(teams).select(
        F.col("team_abbr").alias("_lk_team"),
        *[F.col(src).alias(dst) for src, dst in attrs.items()])
    return df.join(lk, F.col(team_col) == F.col("_lk_team"), "left").drop("_lk_team")


def canonical_teams(schedules: DataFrame, plays: DataFrame, injuries: DataFrame,
                    teams: DataFrame) -> DataFrame:
    """Every raw code seen in the feeds with its canonical code and whether it is known."""
    raw = reduce(DataFrame.unionByName, [
        schedules.select(F.col("home_team").alias("raw_code")),
        schedules.select(F.col("away_team").alias("raw_code")),
        plays.select(F.col("posteam").alias("raw_code")),
        plays.select(F.col("defteam").alias("raw_code")),
        injuries.select(F.col("team").alias("raw_code")),
    ]).where(F.col("raw_code").isNotNull()).distinct()
    mapped = canonicalize(raw.withColumn("canonical", F.col("raw_code")), ["canonical"], teams)
    known = teams.select(F.col("team_abbr").alias("_known")).distinct()
    return (mapped.join(known, F.col("canonical") == F.col("_known"), "left")
                  .select("raw_code", "canonical",
                          F.col("_known").isNotNull().alias("known")))
