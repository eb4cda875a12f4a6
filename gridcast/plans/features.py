"""Game-row jobs: side tables joined to games, matchups, identities, model features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import form as FM
from gridcast.operators import injuries as INJ
from gridcast.operators import quarterback as QB
from gridcast.operators import schedule as S
from gridcast.operators import team_week as TWK
from gridcast.operators import vocab as V
from gridcast.operators.market import attach_market as fill_lines
from gridcast.operators.market import flatten_odds, match_odds
from gridcast.operators.panel import lagged_form as roll
from gridcast.operators.panel import rolling_slope as slope
from gridcast.plans import team_features as T
from gridcast.plans.games import GAMES_CORE_COLUMNS, build_games_core, games_base
from gridcast.plans.run import Run

TW = TWK.TW


class ColumnCollision(ValueError):
    pass


def merge_side_tables(tables: list[DataFrame]) -> DataFrame:
    """Full-outer merge of team-week tables on (season, week, team).

    Any non-key column name appearing in two tables is an error rather than
    a silent drop.
    """
    seen: dict[str, int] = {}
    for i, t in enumerate(tables):
        for c in t.columns:
            if c in TW:
                continue
            if c in seen:
                raise ColumnCollision(f"column {c!r} appears in side tables {seen[c]} and {i}")
            seen[c] = i
    return reduce(lambda a, b: a.join(b, TW, "full"), tables)


def join_sides(games: DataFrame, side: DataFrame, sides=("home", "away")) -> DataFrame:
    """Attach a team-week table once per side, prefixing its columns."""
    cols = [c for c in side.columns if c not in TW]
    out = games
    for s in sides:
        renamed = side.select(F.col("season").alias(f"_{s}_season"), F.col("week").alias(f"_{s}_week"),
                              F.col("team").alias(f"_{s}_team"),
                              *[F.col(c).alias(f"{s}_{c}") for c in cols])
        cond = ((F.col("season") == F.col(f"_{s}_season")) & (F.col("week") == F.col(f"_{s}_week"))
                & (F.col(f"{s}_team") == F.col(f"_{s}_team")))
        out = out.join(renamed, cond, "left").drop(f"_{s}_season", f"_{s}_week", f"_{s}_team")
    return out


# ---------------------------------------------------------------- joined side tables

def join_home_away(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "join_home_away")
    f = run.feeds
    core, _ = build_games_core(run, check=False)
    lag = roll(T._form_panel(f), ["team"], ["season", "week"], ["pass_epa_pp"]).select(*TW, "pass_epa_pp_l8")
    inj = INJ.injury_counts(f.injuries, f.teams).select(*TW, "out_doubtful_total")
    rest = FM.rest_travel(f.games_reg, f.teams).select(*TW, "rest_days")
    stats = f.passer_weeks
    qbc = QB.qb_changed(QB.qb_starter(stats)).select(*TW, "qb_changed")
    wins = FM.win_rates(S.games_to_teams(f.games_reg)).select(*TW, "win_pct_to_date")
    side = run.stage(merge_side_tables([lag, inj, rest, qbc, wins]), "side_tables")
    out = join_sides(core.select("game_id", "season", "week", "home_team", "away_team"), side)
    return out.select("game_id", "home_pass_epa_pp_l8", "away_pass_epa_pp_l8",
                      "home_out_doubtful_total", "away_out_doubtful_total", "home_rest_days",
                      "away_rest_days", "home_qb_changed", "away_qb_changed",
                      "home_win_pct_to_date", "away_win_pct_to_date")


def pass_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "pass_mismatch")
    f = run.feeds
    core = games_base(run).select("game_id", "season", "week", "home_team", "away_team")
    flags = f.scrimmage
    off = TWK.team_week_stats(flags, "posteam")
    odj = TWK.offence_defence_join(off, TWK.team_week_stats(flags, "defteam"))
    home = roll(T.panel(off.select(*TW, "pass_epa_pp"), f.games_all), ["team"], ["season", "week"],
                ["pass_epa_pp"]).select(*TW, F.col("pass_epa_pp_l8").alias("l8"))
    away = roll(T.panel(odj.select(*TW, "def_pass_epa_pp"), f.games_all), ["team"],
                ["season", "week"], ["def_pass_epa_pp"]).select(*TW, F.col("def_pass_epa_pp_l8").alias("l8"))
    out = join_sides(core, home, sides=("home",))
    out = join_sides(out, away, sides=("away",))
    return out.select("game_id", F.col("home_l8").alias("home_l8"),
                      F.col("away_l8").alias("away_def_l8"),
                      (F.col("home_l8") - F.col("away_l8")).alias("pass_mismatch"))


def rolled_team_weeks(run: Run) -> DataFrame:
    """Pre-game rolled team-week statistics without the early-season fill."""
    f = run.feeds
    tw = run.stage(T.team_week_table(run), "team_week_stats_full")
    rows = T.panel(tw.select(*TW, *T.FORM_COLUMNS), f.games_all)
    rows = slope(rows, ["team"], ["season", "week"], T.FORM_COLUMNS)
    return roll(rows, ["team"], ["season", "week"], T.FORM_COLUMNS)


def zero(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0.0))


MATCHUP_COLUMNS = [
    "pass_mismatch", "rush_mismatch", "explosive_pass_mismatch", "explosive_run_mismatch",
    "explosive_reliance_sum", "3d_pass_mismatch", "3d_run_mismatch", "momentum_mismatch_pass",
    "momentum_mismatch_rush", "pressure_mismatch", "motion_mismatch", "tempo_mismatch",
    "time_pos_eff_mismatch", "comeback_mismatch", "def_pressure_edge", "def_tempo_edge",
    "volatility_sum", "turnover_luck_gap", "st_mismatch", "kicker_edge_4055"]


# Team-week columns that the matchups and the upset score read.
MATCHUP_INPUTS = [f"{c}_l8" for c in [
    "pass_epa_pp", "rush_epa_pp", "exp_pass_rate", "exp_run_rate", "exp_rate", "sr_3d_pass_shr", "sr_3d_run_shr",
    "pressure_rate_allowed", "motion_rate", "tempo_vs_avg", "time_pos_eff", "trailing_sr", "epa_sd", "fum_luck",
    "st_epa_mean", "k_fg4055_rate_shr", "def_pass_epa_pp", "def_rush_epa_pp", "def_exp_pass_rate", "def_exp_run_rate",
    "def_sr_3d_pass", "def_sr_3d_run", "def_pressure_rate", "def_motion_rate_allowed", "def_tempo_vs_avg_allowed",
    "def_st_epa_mean"]] + [f"{c}_trend" for c in ["pass_epa_pp", "rush_epa_pp", "def_pass_epa_pp", "def_rush_epa_pp"]]


def matchup_columns() -> dict[str, F.Column]:
    """Differences and sums of both sides' means over eight team-weeks.

    In the sums, and in the luck gap, a side without a value counts as 0.
    """
    def h(n):
        return F.col(f"home_{n}_l8")

    def a(n):
        return F.col(f"away_{n}_l8")
    return {
        "pass_mismatch": h("pass_epa_pp") - a("def_pass_epa_pp"),
        "rush_mismatch": h("rush_epa_pp") - a("def_rush_epa_pp"),
        "explosive_pass_mismatch": h("exp_pass_rate") - a("def_exp_pass_rate"),
        "explosive_run_mismatch": h("exp_run_rate") - a("def_exp_run_rate"),
        "explosive_reliance_sum": zero(h("exp_rate")) + zero(a("exp_rate")),
        "3d_pass_mismatch": h("sr_3d_pass_shr") - a("def_sr_3d_pass"),
        "3d_run_mismatch": h("sr_3d_run_shr") - a("def_sr_3d_run"),
        "momentum_mismatch_pass": F.col("home_pass_epa_pp_trend") - F.col("away_def_pass_epa_pp_trend"),
        "momentum_mismatch_rush": F.col("home_rush_epa_pp_trend") - F.col("away_def_rush_epa_pp_trend"),
        "pressure_mismatch": a("def_pressure_rate") - h("pressure_rate_allowed"),
        "motion_mismatch": h("motion_rate") - a("def_motion_rate_allowed"),
        "tempo_mismatch": h("tempo_vs_avg") - a("tempo_vs_avg"),
        "time_pos_eff_mismatch": h("time_pos_eff") - a("time_pos_eff"),
        "comeback_mismatch": h("trailing_sr") - a("trailing_sr"),
        "def_pressure_edge": h("def_pressure_rate") - a("pressure_rate_allowed"),
        "def_tempo_edge": h("def_tempo_vs_avg_allowed") - a("tempo_vs_avg"),
        "volatility_sum": zero(h("epa_sd")) + zero(a("epa_sd")),
        "turnover_luck_gap": zero(h("fum_luck")) - zero(a("fum_luck")),
        "st_mismatch": h("st_epa_mean") - a("def_st_epa_mean"),
        "kicker_edge_4055": h("k_fg4055_rate_shr") - a("k_fg4055_rate_shr"),
    }


def upset_columns() -> dict[str, F.Column]:
    vol = zero(F.col("home_epa_sd_l8")) + zero(F.col("away_epa_sd_l8"))
    luck = zero(F.col("home_fum_luck_l8")) - zero(F.col("away_fum_luck_l8"))
    mp = F.col("home_pass_epa_pp_trend") - F.col("away_def_pass_epa_pp_trend")
    mr = F.col("home_rush_epa_pp_trend") - F.col("away_def_rush_epa_pp_trend")
    pr = F.col("away_def_pressure_rate_l8") - F.col("home_pressure_rate_allowed_l8")
    score = (F.greatest(vol, F.lit(0.0)) + F.abs(luck) + zero(F.abs(mp)) + zero(F.abs(mr))
             + zero(F.abs(pr)))
    return {"volatility_sum": vol, "turnover_luck_gap": luck, "momentum_mismatch_pass": mp,
            "momentum_mismatch_rush": mr, "pressure_mismatch": pr, "upset_propensity": score}


UPSET_INPUTS = ["epa_sd", "fum_luck", "pass_epa_pp", "rush_epa_pp", "def_pass_epa_pp",
                "def_rush_epa_pp", "def_pressure_rate", "pressure_rate_allowed"]


def upset_propensity(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "upset_propensity")
    core = games_base(run).select("game_id", "season", "week", "home_team", "away_team")
    rolled = rolled_team_weeks(run)
    side = rolled.select(*TW, *[f"{c}_{s}" for c in UPSET_INPUTS for s in ("l8", "trend")])
    out = join_sides(core, side)
    return out.select("game_id", *[e.alias(k) for k, e in upset_columns().items()])


def matchup_features(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "matchup_features")
    core = games_base(run).select("game_id", "season", "week", "home_team", "away_team")
    stats = list(dict.fromkeys(name.removesuffix("_l8").removesuffix("_trend") for name in MATCHUP_INPUTS))
    form = T.form_arrays(run, stats).select(*TW, *T.form_columns(stats, MATCHUP_INPUTS))
    out = join_sides(core, run.stage(form, "matchup_inputs"))
    return out.select("game_id", *[e.alias(k) for k, e in matchup_columns().items()])


# ---------------------------------------------------------------- identities

def backfill_frame(games_reg: DataFrame) -> DataFrame:
    """Per game: null quarterback id or coach filled from the team's latest earlier game.

    Earlier means a smaller (season, week); later games are never used.  Each
    side becomes a team row, a per-team window takes the last non-null value
    over strictly earlier weeks, and the rows are folded back to games.
    """
    def side(s):
        return games_reg.select("game_id", "season", "week", F.lit(s).alias("side"),
                                F.col(f"{s}_team").alias("team"), F.col(f"{s}_qb_id").alias("qb"),
                                F.col(f"{s}_coach").alias("coach"))
    rows = side("home").unionByName(side("away"))
    rows = rows.withColumn("_ord", F.col("season") * 1000 + F.col("week"))
    w = (Window.partitionBy("team").orderBy("_ord")
         .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.select("game_id", "side",
                       F.coalesce("qb", F.last("qb", ignorenulls=True).over(w)).alias("qb"),
                       F.coalesce("coach", F.last("coach", ignorenulls=True).over(w)).alias("coach"))
    return rows.groupBy("game_id").agg(
        *[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{n}")
          for s in ("home", "away") for c, n in (("qb", "qb_id"), ("coach", "coach"))])


def backfilled_ids(run: Run) -> DataFrame:
    base = games_base(run)
    vocab = run.stage(lambda: V.build_vocab(base), "vocab")
    filled = backfill_frame(run.feeds.games_reg)
    games = base.select("game_id").join(filled, "game_id", "left")
    ids = {k: v for k, v in V.ID_COLUMNS.items() if "qb" in k or "coach" in k}
    return V.encode_ids(games, vocab, ids)


def backfill_identity(spark: SparkSession, folder: str) -> DataFrame:
    out = backfilled_ids(Run(spark, folder, "backfill_identity"))
    return out.select("game_id", "home_qb_id", "away_qb_id", "home_coach", "away_coach",
                      "home_qb_idx", "away_qb_idx", "home_coach_idx", "away_coach_idx")


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "coverage_report")
    f = run.feeds
    base = games_base(run)
    lines = fill_lines(f.games_reg, match_odds(f.games_reg, flatten_odds(f.odds_events), f.teams))
    after = lines.select("game_id", *[F.col(c).alias(f"{c}_after") for c in
                                      ("spread_line", "home_moneyline", "away_moneyline")])
    ids = backfilled_ids(run).select("game_id", F.col("home_qb_id").alias("hq_after"),
                                     F.col("away_qb_id").alias("aq_after"))
    d = base.join(after, "game_id", "left").join(ids, "game_id", "left")
    null = F.col
    return d.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(null("home_qb_id").isNull() | null("away_qb_id").isNull()).alias("n_unknown_qb"),
        F.count_if(null("hq_after").isNull() | null("aq_after").isNull()).alias("n_unknown_qb_after"),
        F.count_if(null("home_coach").isNull() | null("away_coach").isNull()).alias("n_unknown_coach"),
        F.count_if(null("spread_line").isNull()).alias("n_missing_spread_before"),
        F.count_if(null("spread_line_after").isNull()).alias("n_missing_spread_after"),
        F.count_if(null("home_moneyline").isNull() | null("away_moneyline").isNull())
        .alias("n_missing_moneyline_before"),
        F.count_if(null("home_moneyline_after").isNull() | null("away_moneyline_after").isNull())
        .alias("n_missing_moneyline_after"))
