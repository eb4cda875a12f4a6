"""Team-week jobs: play flags, aggregates, shrinkage, rolling form, side tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import form as FM
from gridcast.operators import injuries as INJ
from gridcast.operators import plays as P
from gridcast.operators import quarterback as QB
from gridcast.operators import schedule as S
from gridcast.operators import team_week as TWK
from gridcast.operators.panel import lagged_form as roll
from gridcast.operators.panel import rolling_means_filled, rolling_slope as slope, row_means
from gridcast.operators.teams import attach_team_attrs, canonicalize
from gridcast.plans.feeds import Feeds
from gridcast.plans.run import Run

TW = TWK.TW
FORM_STATS = ["pass_epa_pp", "rush_epa_pp", "off_sr", "tempo_pace"]

# Offence statistics carried as pre-game form (previous value, rolling means, trend, slope).
OFFENCE_FORM = [
    "pass_epa_pp", "rush_epa_pp", "off_sr", "pass_sr", "rush_sr", "sr_3d_pass", "sr_3d_run",
    "sr_3d_pass_shr", "sr_3d_run_shr", "sr_close", "sr_leadbig", "epa_sd", "pass_epa_sd",
    "rush_epa_sd", "exp_pass_rate", "exp_run_rate", "exp_rate", "fum_rate", "fum_lost_rate",
    "fum_luck", "int_rate", "int_rate_shr", "fum_rate_shr", "k_fg4055_rate",
    "k_fg4055_rate_shr", "pressure_rate_allowed", "pressure_rate_allowed_shr", "motion_rate",
    "shotgun_rate", "under_center_rate", "seconds_per_play", "tempo_pace", "tempo_vs_avg",
    "time_pos_eff", "trailing_sr", "st_epa_mean", "st_epa_sd"]
# Defence statistics carried the same way.
DEFENCE_FORM = [
    "def_pass_epa_pp", "def_rush_epa_pp", "def_off_sr", "def_pass_sr", "def_rush_sr",
    "def_sr_3d_pass", "def_sr_3d_run", "def_epa_sd", "def_pass_epa_sd", "def_rush_epa_sd",
    "def_exp_pass_rate", "def_exp_run_rate", "def_exp_rate", "def_pressure_rate",
    "def_motion_rate_allowed", "def_shotgun_rate_allowed", "def_under_center_rate_allowed",
    "def_seconds_per_play_allowed", "def_tempo_pace_allowed", "def_tempo_vs_avg_allowed",
    "def_time_pos_eff_allowed", "def_trailing_sr_allowed", "def_st_epa_mean", "def_st_epa_sd"]
FORM_COLUMNS = OFFENCE_FORM + DEFENCE_FORM


# ---------------------------------------------------------------- building blocks

def field_goals(f: Feeds) -> DataFrame:
    return f.plays_where(F.col("play_type") == "field_goal")


def schedule_keys(games: DataFrame) -> DataFrame:
    """(season, week, team) of both sides of every game."""
    return (games.select("season", "week", F.col("home_team").alias("team"))
                 .unionByName(games.select("season", "week", F.col("away_team").alias("team")))
                 .where(F.col("team").isNotNull()).distinct())


def panel(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Stats rows plus a null row for every scheduled team-week without stats.

    Upcoming games thereby get rows, and their form comes from the last played
    weeks rather than from imputed means.
    """
    return schedule_keys(games).join(stats, TW, "full")


def early_fill(df: DataFrame, teams: DataFrame, stats: list[str], max_week: int = 3,
               prior: str = "season") -> DataFrame:
    """Weeks <= max_week: null l4/l8 take the league-season mean of the lagged value;
    null trend and slope become 0.

    ``prior="to_date"`` averages only weeks up to the row's own, keeping every
    filled value known before the row's game.
    """
    df = attach_team_attrs(df, "team", teams, {"league": "_league"})
    if prior == "to_date":
        df = TWK.group_means_to_date(df, ["_league", "season"], "week", stats, suffix="_seasonmean")
    else:
        df = TWK.group_means(df, ["_league", "season"], stats, suffix="_seasonmean")
    early = F.col("week") <= max_week
    repl = {}
    for s in stats:
        for suf in ("_l4", "_l8"):
            c = f"{s}{suf}"
            repl[c] = F.when(early, F.coalesce(F.col(c), F.col(f"{s}_seasonmean"))).otherwise(F.col(c))
        for suf in ("_trend", "_slope5"):
            c = f"{s}{suf}"
            if c in df.columns:
                repl[c] = F.when(early, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c))
    cols = [repl.get(c, F.col(c)).alias(c) for c in df.columns
            if not c.endswith("_seasonmean") and c != "_league"]
    return df.select(*cols)


def team_week_table(run: Run, prior: str = "to_date") -> DataFrame:
    """Same-week team statistics: offence, defence, special teams, kicking, shrinkage, tempo.

    All play-level aggregates come from one pass over the plays
    (``side_aggregates``); the staged result is small, two rows per team-week.
    """
    f = run.feeds
    agg = run.stage(TWK.side_aggregates(f.scrimmage_and_kicks), "side_aggregates")
    tw = TWK.team_week_all(agg)
    kick = tw.select(*TW, "k_fg4055_att", "k_fg4055_rate")
    tw = TWK.shrink_rates(tw.drop("k_fg4055_att", "k_fg4055_rate"), kick, f.teams,
                          keep_inputs=True, prior=prior)
    return TWK.league_relative(tw, f.teams)


def team_week_features_frame(run: Run) -> DataFrame:
    """Pre-game team-week features.

    Every column is known before the team-week's game: same-week statistics
    are replaced by their previous row, rolled over earlier rows only, priors
    use weeks up to the row's own, and win rates come from earlier games.
    """
    f = run.feeds
    tw = run.stage(team_week_table(run), "team_week_stats_full")
    rows = slope(panel(tw.select(*TW, *FORM_COLUMNS), f.games_all), ["team"], ["season", "week"], FORM_COLUMNS)
    rolled = roll(rows, ["team"], ["season", "week"], FORM_COLUMNS)
    filled = early_fill(rolled, f.teams, FORM_COLUMNS, prior="to_date")
    return filled.join(FM.win_rates(S.games_to_teams(f.games_reg)), TW, "left")


FORM_MEASURES = ("l4", "l8", "trend")


def form_arrays(run: Run, stats: list[str], max_week: int = 3) -> DataFrame:
    """(season, week, team, form): the rolling means and trends of many statistics in one array.

    The values equal those of ``team_week_features_frame``, in the order of ``stats`` and, for each,
    of ``FORM_MEASURES``. Statistics stay in their array while they are rolled, so the plan stays small
    and a team-week stays one row however many there are.
    """
    f = run.feeds
    tw = run.stage(lambda: team_week_table(run), "team_week_stats_full")
    rows = panel(tw.select(*TW, F.array(*[F.col(c).cast("double") for c in stats]).alias("_stats")), f.games_all)
    rows = attach_team_attrs(rows, "team", f.teams, {"league": "_league"})
    unknown = F.array_repeat(F.lit(None).cast("double"), len(stats))
    earlier = Window.partitionBy("team").orderBy("season", "week").rowsBetween(-8, -1)
    rows = rows.withColumn("_stats", F.coalesce("_stats", unknown)).select(*TW, "_league", F.collect_list("_stats").over(earlier).alias("_rows"))
    # a table of its own: the means of the league and the join with them both read it
    rolled = run.stage(rows.select(*TW, "_league", F.coalesce(F.try_element_at("_rows", F.lit(-1)), unknown).alias("_previous"),
                                   row_means(len(stats), {4: 2, 8: 3})(F.flatten("_rows")).alias("_both")), f"rolled_{len(stats)}")
    rolled = rolled.select("*", F.slice("_both", 1, len(stats)).alias("_l4"), F.slice("_both", len(stats) + 1, len(stats)).alias("_l8"))
    early = F.col("week") <= max_week
    same = F.col("_league").eqNullSafe(F.col("_g")) & (F.col("season") == F.col("_s")) & (F.col("week") == F.col("_w"))
    found = rolled.join(league_means_to_date(rolled.where(early)), same, "left")
    means = F.coalesce("_means", unknown)
    trends = F.zip_with("_l4", "_l8", lambda short, long: F.when(early, F.coalesce(short - long, F.lit(0.0))).otherwise(short - long))
    filled = [F.zip_with(c, means, lambda x, mean: F.coalesce(x, mean)) for c in ("_l4", "_l8")]
    measures = F.transform(F.arrays_zip(filled[0].alias("l4"), filled[1].alias("l8"), trends.alias("trend")),
                           lambda x: F.array(x["l4"], x["l8"], x["trend"]))
    return found.select(*TW, F.flatten(measures).alias("form"))


def league_means_to_date(rows: DataFrame) -> DataFrame:
    """Per league `_g`, season `_s` and week `_w`: the means `_means` of `_previous` by place, over its weeks so far."""
    before = Window.partitionBy("_g", "_s", "_p").orderBy("_w").rowsBetween(Window.unboundedPreceding, 0)
    entries = rows.select(F.col("_league").alias("_g"), F.col("season").alias("_s"), F.col("week").alias("_w"),
                          F.posexplode("_previous").alias("_p", "x"))
    weekly = entries.groupBy("_g", "_s", "_p", "_w").agg(F.sum("x").alias("_sum"), F.count("x").alias("_n"))
    mean = F.try_divide(F.sum("_sum").over(before), F.sum("_n").over(before))
    found = weekly.select("_g", "_s", "_w", "_p", mean.alias("_mean")).groupBy("_g", "_s", "_w").agg(
        F.array_sort(F.collect_list(F.struct("_p", "_mean"))).alias("_all"))
    return found.select("_g", "_s", "_w", F.col("_all._mean").alias("_means"))


def form_columns(stats: list[str], names: list[str]) -> list[F.Column]:
    """Chosen means and trends of ``form_arrays`` as columns."""
    places = {f"{c}_{m}": i for i, (c, m) in enumerate((c, m) for c in stats for m in FORM_MEASURES)}
    return [F.get("form", F.lit(places[name])).alias(name) for name in names]


# ---------------------------------------------------------------- jobs

def play_indicators(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "play_indicators").feeds
    return f.scrimmage.select(*P.PLAY_INDICATOR_COLUMNS)


def play_clock(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "play_clock").feeds
    return f.scrimmage.select("game_id", "play_id", "play_sec")


def situational_flags(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "situational_flags").feeds
    return P.situational_flags(P.unique_plays(f.plays_raw))


def team_week_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Offensive counters and rates per team-week, written as a table."""
    run = Run(spark, folder, "team_week_stats")
    return run.stage(TWK.team_week_stats(run.feeds.scrimmage, "posteam"), "team_week_stats")


def epa_volatility(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "epa_volatility").feeds
    return TWK.epa_volatility(f.scrimmage, "posteam")


def special_teams(spark: SparkSession, folder: str) -> DataFrame:
    return TWK.special_teams(
        Run(spark, folder, "special_teams").feeds.plays_where(F.col("play_type").isin(*P.SPECIAL_TEAMS_TYPES)))


def kicker_range(spark: SparkSession, folder: str) -> DataFrame:
    return TWK.kicker_range(field_goals(Run(spark, folder, "kicker_range").feeds))


def team_week_compact(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "team_week_compact").feeds
    return TWK.team_week_compact(f.plays_where(F.col("season_type") == "REG"), "posteam")


def offence_defence_join(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "offence_defence_join").feeds
    flags = f.scrimmage
    j = TWK.offence_defence_join(TWK.team_week_stats(flags, "posteam"),
                                 TWK.team_week_stats(flags, "defteam"))
    return j.select(*TW, "n_off_plays", "def_n_off_plays", "pass_epa_pp", "def_pass_epa_pp",
                    "pressure_rate_allowed", "def_pressure_rate", "motion_rate",
                    "def_motion_rate_allowed", "tempo_pace", "def_tempo_pace_allowed",
                    "trailing_sr", "def_trailing_sr_allowed")


def shrink_rates(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "shrink_rates").feeds
    stats = TWK.team_week_stats(f.scrimmage, "posteam")
    return TWK.shrink_rates(stats, TWK.kicker_range(field_goals(f)), f.teams)


def league_relative(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "league_relative").feeds
    flags = f.scrimmage
    j = TWK.offence_defence_join(TWK.team_week_stats(flags, "posteam"),
                                 TWK.team_week_stats(flags, "defteam"))
    return TWK.league_relative(j, f.teams).select(*TW, "tempo_vs_avg", "def_tempo_vs_avg_allowed")


def _form_panel(f: Feeds) -> DataFrame:
    stats = TWK.team_week_stats(f.scrimmage, "posteam").select(*TW, *FORM_STATS)
    return panel(stats, f.games_all)


def lagged_form(spark: SparkSession, folder: str) -> DataFrame:
    """Previous value, 4- and 8-week means and trend of four offensive statistics."""
    f = Run(spark, folder, "lagged_form").feeds
    out = roll(_form_panel(f), ["team"], ["season", "week"], FORM_STATS)
    return out.select(*TW, *[f"{s}{x}" for s in FORM_STATS for x in ("", "_l4", "_l8", "_trend")])


def rolling_slope(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "rolling_slope").feeds
    out = slope(_form_panel(f), ["team"], ["season", "week"], FORM_STATS)
    return out.select(*TW, *[f"{s}_slope5" for s in FORM_STATS])


def early_season_fill(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "early_season_fill").feeds
    rows = slope(_form_panel(f), ["team"], ["season", "week"], FORM_STATS)
    rows = roll(rows, ["team"], ["season", "week"], FORM_STATS)
    out = early_fill(rows, f.teams, FORM_STATS)
    return out.select(*TW, *[f"{s}{x}" for s in FORM_STATS
                             for x in ("_l4", "_l8", "_trend", "_slope5")])


def win_rates(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "win_rates").feeds
    return FM.win_rates(S.games_to_teams(f.games_reg))


def rest_travel(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "rest_travel")
    return run.stage(FM.rest_travel(run.feeds.games_reg, run.feeds.teams), "rest_travel")


def team_week_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full pre-game team-week feature table, written once."""
    run = Run(spark, folder, "team_week_features")
    return run.stage(team_week_features_frame(run), "team_week_features")


def compact_features_frame(f: Feeds) -> DataFrame:
    reg = f.plays_where(F.col("season_type") == "REG")
    stats = TWK.COMPACT_STATS
    off = TWK.team_week_compact(reg, "posteam")
    dfn = TWK.team_week_compact(reg, "defteam")
    off = off.select(*TW, *[F.col(s).alias(f"off_{s}") for s in stats])
    dfn = dfn.select(*TW, *[F.col(s).alias(f"def_{s}") for s in stats])
    both = off.join(dfn, TW, "full")
    cols = [f"{p}_{s}" for p in ("off", "def") for s in stats]
    both = both.select(*TW, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    return rolling_means_filled(both, ["team"], ["season", "week"], cols)


def team_week_features_compact(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "team_week_features_compact")
    return run.stage(compact_features_frame(run.feeds), "team_week_features_compact")


# ---------------------------------------------------------------- injuries and passers

def injury_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "injury_counts")
    f = run.feeds
    return run.stage(INJ.injury_counts(f.injuries, f.teams), "injury_counts")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Injury reports under one declared schema, whatever the source column names."""
    raw = spark.read.parquet(f"{folder.rstrip('/')}/injuries.parquet")
    return INJ.conform_columns(raw, INJ.INJURY_CANDIDATES)


def qb_week_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder, "qb_week_stats").feeds.passer_weeks


def qb_starter(spark: SparkSession, folder: str) -> DataFrame:
    return QB.qb_starter(Run(spark, folder, "qb_starter").feeds.passer_weeks)


def qb_form(spark: SparkSession, folder: str) -> DataFrame:
    stats = Run(spark, folder, "qb_form").feeds.passer_weeks
    return QB.qb_form(stats, QB.qb_starter(stats))


def qb_changed(spark: SparkSession, folder: str) -> DataFrame:
    stats = Run(spark, folder, "qb_changed").feeds.passer_weeks
    return QB.qb_changed(QB.qb_starter(stats))


def qb_out(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "qb_out").feeds
    starters = QB.qb_starter(f.passer_weeks)
    return INJ.qb_out(starters, f.injuries, f.teams)


def qb_tables(run: Run) -> DataFrame:
    """Starter, rolling form, change flag and injury counts per team-week."""
    f = run.feeds
    stats = run.stage(f.passer_weeks, "qb_week_stats")
    starters = QB.qb_starter(stats)
    form = run.stage(QB.qb_form(stats, starters), "qb_form")
    flags = QB.qb_changed(starters).drop("qb_id").join(
        INJ.qb_out(starters, f.injuries, f.teams), TW, "left")
    flags = run.stage(flags, "qb_flags")
    return (starters.join(form.drop("qb_id"), TW, "left")
                    .join(flags, TW, "left")
                    .select(*TW, "qb_id", "qb_name", "qb_db_week", *QB.QB_FORM_COLUMNS,
                            "qb_changed", "qb_out_count", "qb_is_out"))


def qb_form_and_flags(spark: SparkSession, folder: str) -> DataFrame:
    return qb_tables(Run(spark, folder, "qb_form_and_flags"))
