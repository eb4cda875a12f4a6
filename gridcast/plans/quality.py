"""Data-quality jobs: profiles, contract checks with quarantine, approximate summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators import plays as P
from gridcast.operators.schedule import keep_last
from gridcast.operators.teams import canonical_teams, canonicalize
from gridcast.plans.run import Run
from gridcast.sources.tables import table_path

VIOLATION_SCHEMA = "check_name string, entity string, n_rows bigint"


def profile(df: DataFrame) -> DataFrame:
    """Row count, and per column its type and share of null (or NaN) values.

    One aggregate pass counts every column's nulls; the single result row is
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_m{i}").alias("_missing"))
               for i, f in enumerate(df.schema.fields)]
    out = row.select("_rows", F.inline(F.array(*entries)))
    frac = F.when(F.col("_rows") > 0, F.bround(F.col("_missing") / F.col("_rows"), 3))
    return out.select("column_name", "data_type", frac.alias("null_fraction"),
                      F.col("_rows").alias("row_count"))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return profile(spark.read.parquet(table_path(folder, "plays")))


def violations(f, teams: DataFrame) -> DataFrame:
    """Every contract violation of the raw feeds, one row per (check, entity)."""
    sched, plays, inj = f.schedules, f.plays_raw, f.injuries
    versions = (sched.groupBy("game_id")
                     .agg(F.count(F.lit(1)).alias("n_rows"),
                          F.count_distinct("updated_at").alias("_v"))
                     .where(F.col("_v") > 1)
                     .select(F.lit("schedule_versions").alias("check_name"),
                             F.col("game_id").alias("entity"), "n_rows"))
    repeated = (plays.groupBy("game_id", "play_id").agg(F.count(F.lit(1)).alias("n_rows"))
                     .where(F.col("n_rows") > 1)
                     .select(F.lit("repeated_play").alias("check_name"),
                             F.concat_ws(":", "game_id", F.col("play_id").cast("string")).alias("entity"),
                             "n_rows"))
    orphan = (plays.join(sched.select("game_id").distinct(), "game_id", "left_anti")
                   .groupBy("game_id").agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit("orphan_play").alias("check_name"),
                           F.col("game_id").alias("entity"), "n_rows"))
    codes = reduce(DataFrame.unionByName, [
        sched.select(F.col("home_team").alias("code")),
        sched.select(F.col("away_team").alias("code")),
        plays.select(F.col("posteam").alias("code")),
        plays.select(F.col("defteam").alias("code")),
        inj.select(F.col("team").alias("code"))]).where(F.col("code").isNotNull())
    known = teams.select(F.col("team_abbr").alias("code")).distinct()
    unknown = (canonicalize(codes, ["code"], teams).join(known, "code", "left_anti")
               .groupBy("code").agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit("unknown_team").alias("check_name"), F.col("code").alias("entity"), "n_rows"))
    latest = keep_last(sched)
    played = latest.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    no_plays = (played.join(plays.select("game_id").distinct(), "game_id", "left_anti")
                      .select(F.lit("played_without_plays").alias("check_name"),
                              F.col("game_id").alias("entity"), F.lit(1).cast("long").alias("n_rows")))
    fs = P.final_scores(plays)
    mismatch = (latest.join(fs, "game_id")
                      .where(~(F.col("home_score").eqNullSafe(F.col("final_home_score"))
                               & F.col("away_score").eqNullSafe(F.col("final_away_score"))))
                      .select(F.lit("score_mismatch").alias("check_name"),
                              F.col("game_id").alias("entity"), F.lit(1).cast("long").alias("n_rows")))
    return reduce(DataFrame.unionByName, [versions, repeated, orphan, unknown, no_plays, mismatch])


def split_rows(f, found: DataFrame, codes: DataFrame) -> dict[str, DataFrame]:
    """The rows of each feed with ``status``: 'quarantine' for rows that break a contract, else 'clean'.

    Of repeated plays one copy may stay clean, and of a game's schedule rows the latest version. A
    game without plays or with other scores than its plays loses all its schedule rows.
    ``codes`` tells which raw team codes are known.
    """
    unknown = codes.where(~F.col("known")).select("raw_code")

    def games(*checks: str) -> DataFrame:
        return found.where(F.col("check_name").isin(*checks)).select("entity")

    def surplus(keys: list[str], order: Column) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(order)) > 1

    rules = {
        "schedules": (f.schedules, surplus(["game_id"], F.col("updated_at").desc_nulls_last()),
                      {"home_team": unknown, "away_team": unknown,
                       "game_id": games("played_without_plays", "score_mismatch")}),
        "plays": (f.plays_raw, surplus(["game_id", "play_id"], F.col("play_id")),
                  {"posteam": unknown, "defteam": unknown, "game_id": games("orphan_play")}),
        "injuries": (f.injuries, F.lit(False), {"team": unknown})}
    out = {}
    for name, (rows, bad, offenders) in rules.items():
        rows = rows.withColumn("_bad", bad)
        for column, values in offenders.items():
            values = values.toDF("_value").distinct()
            rows = (rows.join(values, F.col(column) == F.col("_value"), "left")
                        .withColumn("_bad", F.col("_bad") | F.col("_value").isNotNull()).drop("_value"))
        out[name] = rows.withColumn("status", F.when(F.col("_bad"), "quarantine").otherwise("clean")).drop("_bad")
    return out


def check_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the violations table, and each feed with its offending rows in a partition apart."""
    run = Run(spark, folder, "check_contracts")
    f = run.feeds
    found = run.stage(violations(f, f.teams), "violations")
    codes = run.stage(canonical_teams(f.schedules, f.plays_raw, f.injuries, f.teams), "team_codes")
    for name, rows in split_rows(f, found, codes).items():
        rows.write.partitionBy("status").parquet(f"{run.dir}/{name}")
    return found


def approx_distinct_passers(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ passer counts per league and season (1% relative deviation)."""
    plays = Run(spark, folder, "approx_distinct_passers").feeds.plays_raw
    return (plays.where(F.col("passer_player_id").isNotNull())
                 .groupBy("league", "season")
                 .agg(F.approx_count_distinct("passer_player_id", rsd=0.01).alias("n_passers_approx"),
                      F.count(F.lit(1)).alias("n_plays")))


def approx_epa_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Greenwald-Khanna EPA percentiles per team-season (rank error well under 1%)."""
    f = Run(spark, folder, "approx_epa_quantiles").feeds
    flags = f.scrimmage.where(F.col("epa").isNotNull() & F.col("posteam").isNotNull())
    q = F.percentile_approx("epa", [0.1, 0.5, 0.9], 10000)
    return (flags.groupBy("season", F.col("posteam").alias("team"))
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                 .select("season", "team", "n", F.col("_q")[0].alias("epa_p10"),
                         F.col("_q")[1].alias("epa_p50"), F.col("_q")[2].alias("epa_p90")))
