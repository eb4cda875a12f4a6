"""Team-week aggregates of plays: offence, defence, special teams, kicking, shrinkage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import ratio, ratio_or_zero, zero_if_null
from gridcast.operators.plays import SPECIAL_TEAMS_TYPES
from gridcast.operators.teams import attach_team_attrs

TW = ["season", "week", "team"]

COUNTER_COLUMNS = [
    "n_off_plays", "n_pass", "n_run", "pass_epa_sum", "run_epa_sum", "succ_all",
    "pass_succ", "run_succ", "d3p_succ", "d3p_att", "d3r_succ", "d3r_att", "close_succ",
    "close_cnt", "lead_succ", "lead_cnt", "trail_succ", "trail_cnt", "fum", "fum_lost",
    "ints", "exp_pass_cnt", "exp_run_cnt", "sacks", "qb_hits", "pressures", "motion_cnt",
    "shotgun_cnt", "under_center_cnt", "play_sec", "drive_count"]

RATE_COLUMNS = [
    "pass_epa_pp", "rush_epa_pp", "off_sr", "pass_sr", "rush_sr", "sr_3d_pass",
    "sr_3d_run", "sr_close", "sr_leadbig", "trailing_sr", "fum_rate", "fum_lost_rate",
    "int_rate", "pressure_rate_allowed", "motion_rate", "shotgun_rate",
    "under_center_rate", "seconds_per_play", "tempo_pace", "time_pos_eff",
    "exp_pass_rate", "exp_run_rate", "exp_rate"]

# Defence columns that describe what a defence allowed, named with an _allowed suffix.
ALLOWED_SUFFIX = ["motion_rate", "shotgun_rate", "under_center_rate", "seconds_per_play",
                  "tempo_pace", "time_pos_eff", "trailing_sr"]


def counter_aggs(kept: Column) -> list[Column]:
    """Counter aggregates over the rows where ``kept`` holds (flags are 0/1)."""
    c = F.col
    succ = c("succ")

    def s(x):
        return F.sum(F.when(kept, x))
    return [
        F.count_if(kept).alias("n_off_plays"),
        s(c("is_pass")).alias("n_pass"),
        s(c("is_run")).alias("n_run"),
        F.coalesce(F.sum(F.when(kept & (c("is_pass") == 1), c("epa"))), F.lit(0.0)).alias("pass_epa_sum"),
        F.coalesce(F.sum(F.when(kept & (c("is_run") == 1), c("epa"))), F.lit(0.0)).alias("run_epa_sum"),
        s(succ).alias("succ_all"),
        s(succ * c("is_pass")).alias("pass_succ"),
        s(succ * c("is_run")).alias("run_succ"),
        s(succ * c("is_d3_pass")).alias("d3p_succ"),
        s(c("is_d3_pass")).alias("d3p_att"),
        s(succ * c("is_d3_run")).alias("d3r_succ"),
        s(c("is_d3_run")).alias("d3r_att"),
        s(succ * c("close")).alias("close_succ"),
        s(c("close")).alias("close_cnt"),
        s(succ * c("lead")).alias("lead_succ"),
        s(c("lead")).alias("lead_cnt"),
        s(succ * c("trail")).alias("trail_succ"),
        s(c("trail")).alias("trail_cnt"),
        s(c("fumble")).alias("fum"),
        s(c("fumble_lost")).alias("fum_lost"),
        s(c("interception")).alias("ints"),
        s(c("exp_pass")).alias("exp_pass_cnt"),
        s(c("exp_run")).alias("exp_run_cnt"),
        s(c("sack")).alias("sacks"),
        s(c("qb_hit")).alias("qb_hits"),
        s(c("pressure")).alias("pressures"),
        s(c("has_motion")).alias("motion_cnt"),
        s(c("is_shotgun")).alias("shotgun_cnt"),
        s(c("is_under_center")).alias("under_center_cnt"),
        s(c("play_sec")).alias("play_sec"),
        F.count_distinct(F.when(kept, c("drive"))).alias("drive_count"),
    ]


def volatility_aggs(kept: Column) -> list[Column]:
    c = F.col
    return [F.stddev_samp(F.when(kept, c("epa"))).alias("epa_sd"),
            F.stddev_samp(F.when(kept & (c("is_pass") == 1), c("epa"))).alias("pass_epa_sd"),
            F.stddev_samp(F.when(kept & (c("is_run") == 1), c("epa"))).alias("rush_epa_sd")]


def special_aggs(prefix: str = "") -> list[Column]:
    st = F.coalesce(F.col("play_type").isin(*SPECIAL_TEAMS_TYPES), F.lit(False))
    return [F.avg(F.when(st, F.col("epa"))).alias(f"{prefix}st_epa_mean"),
            F.stddev_samp(F.when(st, F.col("epa"))).alias(f"{prefix}st_epa_sd"),
            F.count_if(st).alias(f"{prefix}st_n")]


def kicker_aggs(lo: float = 40.0, hi: float = 55.0) -> list[Column]:
    fg = F.coalesce(F.col("play_type") == "field_goal", F.lit(False))
    in_range = fg & F.coalesce(F.col("kick_distance").between(lo, hi), F.lit(False))
    made = F.coalesce(F.lower(F.col("field_goal_result")) == "made", F.lit(False))
    return [F.count_if(fg).alias("_fg_n"),
            F.count_if(in_range).alias("k_fg4055_att"),
            F.count_if(in_range & made).alias("k_fg4055_made")]


def rate_columns() -> dict[str, Column]:
    c = F.col
    n = c("n_off_plays")
    return {
        "pass_epa_pp": ratio("pass_epa_sum", "n_pass"),
        "rush_epa_pp": ratio("run_epa_sum", "n_run"),
        "off_sr": ratio("succ_all", n),
        "pass_sr": ratio("pass_succ", "n_pass"),
        "rush_sr": ratio("run_succ", "n_run"),
        "sr_3d_pass": ratio("d3p_succ", "d3p_att"),
        "sr_3d_run": ratio("d3r_succ", "d3r_att"),
        "sr_close": ratio("close_succ", "close_cnt"),
        "sr_leadbig": ratio("lead_succ", "lead_cnt"),
        "trailing_sr": ratio("trail_succ", "trail_cnt"),
        "fum_rate": ratio("fum", n),
        "fum_lost_rate": ratio("fum_lost", n),
        "int_rate": ratio("ints", "n_pass"),
        "pressure_rate_allowed": ratio(c("sacks") + c("qb_hits") + c("pressures"),
                                       c("n_pass") + c("sacks")),
        "motion_rate": ratio("motion_cnt", n),
        "shotgun_rate": ratio("shotgun_cnt", n),
        "under_center_rate": ratio("under_center_cnt", n),
        "seconds_per_play": ratio("play_sec", n),
        "tempo_pace": ratio(n * 60.0, "play_sec"),
        "time_pos_eff": ratio("play_sec", "drive_count"),
        "exp_pass_rate": ratio("exp_pass_cnt", "n_pass"),
        "exp_run_rate": ratio("exp_run_cnt", "n_run"),
        "exp_rate": ratio(c("exp_pass_cnt") + c("exp_run_cnt"), n),
    }


def finish_stats(agg: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Counters (as bigint) and rates of aggregated team-week rows."""
    doubles = {"pass_epa_sum", "run_epa_sum", "succ_all", "pass_succ", "run_succ", "d3p_succ",
               "d3r_succ", "close_succ", "lead_succ", "trail_succ", "play_sec"}
    counters = [F.col(c).cast("double" if c in doubles else "long").alias(c) for c in COUNTER_COLUMNS]
    return agg.select(*TW, *counters, *[e.alias(k) for k, e in rate_columns().items()], *extra)


def team_week_stats(flags: DataFrame, team_col: str = "posteam") -> DataFrame:
    """Counters and rates per (season, week, team) from flagged plays (``play_flags``).

    One hash aggregate with conditional inputs over the scrimmage plays; it
    combines map-side, so one partial row per team-week and task is shuffled.
    """
    kept = flags.where(F.col("kept") & F.col(team_col).isNotNull())
    agg = kept.groupBy("season", "week", F.col(team_col).alias("team")).agg(*counter_aggs(F.lit(True)))
    return finish_stats(agg)


def side_aggregates(flags: DataFrame) -> DataFrame:
    """Every team-week aggregate of both sides in one pass over the plays.

    Each play is emitted once for its offence and once for its defence; one
    grouped aggregate then yields scrimmage counters, EPA deviations,
    special-teams and kicking figures per (season, week, team, side).
    """
    sides = F.array(F.struct(F.lit("off").alias("side"), F.col("posteam").alias("team")),
                    F.struct(F.lit("def").alias("side"), F.col("defteam").alias("team")))
    rows = (flags.withColumn("_s", F.explode(sides))
                 .select("*", F.col("_s.side").alias("side"), F.col("_s.team").alias("team"))
                 .drop("_s"))
    rows = rows.where(F.col("team").isNotNull())
    kept = F.col("kept")
    return rows.groupBy("season", "week", "team", "side").agg(
        *counter_aggs(kept), *volatility_aggs(kept), *special_aggs(), *kicker_aggs())


def team_week_all(agg: DataFrame) -> DataFrame:
    """Offence, defence (renamed), special teams and kicking per team-week.

    ``agg`` is ``side_aggregates`` output (small: two rows per team-week).
    """
    vol = ["epa_sd", "pass_epa_sd", "rush_epa_sd"]
    off = finish_stats(agg.where((F.col("side") == "off") & (F.col("n_off_plays") > 0)), vol)
    dfn = finish_stats(agg.where((F.col("side") == "def") & (F.col("n_off_plays") > 0)), vol)
    tw = offence_defence_join(off, dfn)
    st_off = agg.where((F.col("side") == "off") & (F.col("st_n") > 0)).select(
        *TW, "st_epa_mean", "st_epa_sd", "st_n")
    st_def = agg.where((F.col("side") == "def") & (F.col("st_n") > 0)).select(
        *TW, F.col("st_epa_mean").alias("def_st_epa_mean"), F.col("st_epa_sd").alias("def_st_epa_sd"),
        F.col("st_n").alias("def_st_n"))
    kick = agg.where((F.col("side") == "off") & (F.col("_fg_n") > 0)).select(
        *TW, "k_fg4055_att", "k_fg4055_made",
        ratio("k_fg4055_made", "k_fg4055_att").alias("k_fg4055_rate"))
    return tw.join(st_off.join(st_def, TW, "full"), TW, "left").join(kick, TW, "left")


def defence_names(cols: list[str]) -> dict[str, str]:
    """Offence column name -> defence column name."""
    out = {}
    for col in cols:
        if col in TW:
            continue
        if col == "pressure_rate_allowed":
            out[col] = "def_pressure_rate"
        elif col in ALLOWED_SUFFIX:
            out[col] = f"def_{col}_allowed"
        else:
            out[col] = f"def_{col}"
    return out


def offence_defence_join(offence: DataFrame, defence: DataFrame) -> DataFrame:
    """Offence and (renamed) defence statistics side by side; full outer on team-week."""
    names = defence_names(defence.columns)
    d = defence.select(*TW, *[F.col(k).alias(v) for k, v in names.items()])
    return offence.join(d, TW, "full")


def epa_volatility(flags: DataFrame, team_col: str = "posteam") -> DataFrame:
    """Sample standard deviation of EPA over all, pass and run plays per team-week."""
    kept = flags.where(F.col("kept") & F.col(team_col).isNotNull())
    return (kept.groupBy("season", "week", F.col(team_col).alias("team"))
                .agg(*volatility_aggs(F.lit(True))))


def special_teams(plays: DataFrame) -> DataFrame:
    """EPA mean, sample deviation and play count on kicking plays, for both sides."""
    st = plays.where(F.col("play_type").isin(*SPECIAL_TEAMS_TYPES))

    def side(team_col, prefix):
        return (st.where(F.col(team_col).isNotNull())
                  .groupBy("season", "week", F.col(team_col).alias("team"))
                  .agg(F.avg("epa").alias(f"{prefix}st_epa_mean"),
                       F.stddev_samp("epa").alias(f"{prefix}st_epa_sd"),
                       F.count(F.lit(1)).alias(f"{prefix}st_n")))
    return side("posteam", "").join(side("defteam", "def_"), TW, "full")


def kicker_range(plays: DataFrame, lo: float = 40.0, hi: float = 55.0) -> DataFrame:
    """Field-goal attempts, makes and rate between ``lo`` and ``hi`` yards."""
    fg = plays.where((F.col("play_type") == "field_goal") & F.col("posteam").isNotNull())
    in_range = F.col("kick_distance").between(lo, hi)
    made = F.lower(F.col("field_goal_result")) == "made"
    return (fg.groupBy("season", "week", F.col("posteam").alias("team"))
              .agg(F.count_if(in_range).alias("k_fg4055_att"),
                   F.count_if(in_range & made).alias("k_fg4055_made"))
              .withColumn("k_fg4055_rate", ratio("k_fg4055_made", "k_fg4055_att")))


COMPACT_STATS = ["plays", "epa_per_play", "success_rate", "pass_rate", "ed_pass_rate",
                 "rz_td_rate", "penalty_rate", "penalty_yds_per_play"]


def team_week_compact(plays: DataFrame, team_col: str = "posteam") -> DataFrame:
    """Eight compact statistics per team-week over all plays of ``plays``."""
    c = F.col
    early = c("down").isin(1, 2)
    rz = c("yardline_100") <= 20
    td = (c("pass_touchdown") == 1) | (c("rush_touchdown") == 1)
    agg = (plays.where(c(team_col).isNotNull())
           .groupBy("season", "week", c(team_col).alias("team"))
           .agg(F.count(F.lit(1)).alias("plays"),
                F.avg("epa").alias("epa_per_play"),
                F.avg("success").alias("success_rate"),
                F.avg("pass").alias("pass_rate"),
                F.sum(F.when(early, c("pass"))).alias("_ed_pass"),
                F.count_if(early).alias("_ed_plays"),
                F.count_if(rz & td).alias("_rz_td"),
                F.count_if(rz).alias("_rz_plays"),
                F.avg(zero_if_null("penalty")).alias("penalty_rate"),
                F.sum(F.coalesce(c("penalty_yards"), F.lit(0.0))).alias("_pen_yds")))
    return agg.select(*TW, "plays", "epa_per_play", "success_rate", "pass_rate",
                      ratio_or_zero("_ed_pass", "_ed_plays").alias("ed_pass_rate"),
                      ratio_or_zero("_rz_td", "_rz_plays").alias("rz_td_rate"),
                      "penalty_rate",
                      ratio_or_zero("_pen_yds", "plays").alias("penalty_yds_per_play"))


# (rate, sample-size columns summed, prior strength) of each shrunk rate.
SHRINK_SPECS = {
    "sr_3d_pass_shr": ("sr_3d_pass", ["d3p_att"], 100.0),
    "sr_3d_run_shr": ("sr_3d_run", ["d3r_att"], 100.0),
    "int_rate_shr": ("int_rate", ["n_pass"], 300.0),
    "fum_rate_shr": ("fum_rate", ["n_off_plays"], 200.0),
    "k_fg4055_rate_shr": ("k_fg4055_rate", ["k_fg4055_att"], 10.0),
    "pressure_rate_allowed_shr": ("pressure_rate_allowed", ["n_pass", "sacks"], 150.0),
}


def group_means(df: DataFrame, keys: list[str], cols: list[str], suffix: str = "_prior") -> DataFrame:
    """Attach unweighted group means of ``cols``.

    The means are a grouped aggregate (one row per group) joined back on the
    keys with null-safe equality, so no group is ever collected into one task.
    """
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"{c}{suffix}") for c in cols])
    renamed = means.select(*[F.col(k).alias(f"_gk_{k}") for k in keys],
                           *[f"{c}{suffix}" for c in cols])
    cond = None
    for k in keys:
        e = df[k].eqNullSafe(renamed[f"_gk_{k}"])
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "left").drop(*[f"_gk_{k}" for k in keys])


def group_means_to_date(df: DataFrame, keys: list[str], order: str, cols: list[str],
                        suffix: str = "_prior") -> DataFrame:
    """Attach means over rows of the same group whose ``order`` is at most the row's.

    Sums and counts are first reduced to one row per (group, order value); the
    running totals are a window over that small table, joined back null-safely.
    """
    by_step = df.groupBy(*keys, order).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in cols], *[F.count(c).alias(f"_n_{c}") for c in cols])
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = by_step.select(
        *[F.col(k).alias(f"_gk_{k}") for k in keys], F.col(order).alias("_gk_order"),
        *[F.try_divide(F.sum(f"_s_{c}").over(w), F.sum(f"_n_{c}").over(w)).alias(f"{c}{suffix}")
          for c in cols])
    cond = df[order] == running["_gk_order"]
    for k in keys:
        cond = cond & df[k].eqNullSafe(running[f"_gk_{k}"])
    return df.join(running, cond, "left").drop(*[f"_gk_{k}" for k in keys], "_gk_order")


def shrink(rate, n, k: float, prior) -> F.Column:
    """(rate * n + k * prior) / (n + k); null when n is null or not positive."""
    return F.when(n.isNull() | (n <= 0) | rate.isNull() | prior.isNull(),
                  F.lit(None).cast("double")).otherwise((rate * n + k * prior) / (n + k))


def shrink_rates(stats: DataFrame, kicking: DataFrame, teams: DataFrame,
                 keep_inputs: bool = False, prior: str = "season") -> DataFrame:
    """Shrink noisy rates toward their league-season mean; adds fumble luck.

    ``prior="season"`` uses the whole season's mean; ``prior="to_date"`` only
    weeks up to the row's own, so no later week influences a row.
    """
    df = stats.join(kicking.select(*TW, "k_fg4055_att", "k_fg4055_rate"), TW, "left")
    df = attach_team_attrs(df, "team", teams, {"league": "_league"})
    rates = sorted({spec[0] for spec in SHRINK_SPECS.values()})
    if prior == "to_date":
        df = group_means_to_date(df, ["_league", "season"], "week", rates)
    else:
        df = group_means(df, ["_league", "season"], rates)
    def size(cols):
        total = F.col(cols[0])
        for c in cols[1:]:
            total = total + F.col(c)
        return total
    out = {name: shrink(F.col(rate), size(n), k, F.col(f"{rate}_prior"))
           for name, (rate, n, k) in SHRINK_SPECS.items()}
    out["fum_luck"] = F.col("fum_lost_rate") - 0.5 * F.col("fum_rate")
    base = [F.col(c) for c in df.columns if c not in TW and not c.endswith("_prior")
            and c != "_league"] if keep_inputs else []
    return df.select(*TW, *base, *[e.alias(k) for k, e in out.items()])


def league_relative(joined: DataFrame, teams: DataFrame) -> DataFrame:
    """Tempo minus the league's mean tempo of the same week, offence and defence."""
    df = attach_team_attrs(joined, "team", teams, {"league": "_league"})
    df = group_means(df, ["_league", "season", "week"], ["tempo_pace", "def_tempo_pace_allowed"],
                     suffix="_wk")
    return df.select(
        *[c for c in joined.columns],
        (F.col("tempo_pace") - F.col("tempo_pace_wk")).alias("tempo_vs_avg"),
        (F.col("def_tempo_pace_allowed") - F.col("def_tempo_pace_allowed_wk"))
        .alias("def_tempo_vs_avg_allowed"))
