"""Predictions from saved models: scored games, blended weekly calls, picks and overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.probability import moneyline_prob
from gridcast.operators import evaluate as E
from gridcast.operators import market as M
from gridcast.operators import modeling as ML
from gridcast.operators.schedule import market_probability
from gridcast.operators.standings import outlook
from gridcast.plans import market_jobs as MJ
from gridcast.plans.games import build_games_core, games_base
from gridcast.plans.models import score_points, score_wins, train_points_models, train_win_model
from gridcast.plans.run import Run
from gridcast.plans.store import ModelStore
from gridcast.session import cut_lineage
from gridcast.sources.export import write_weekly_csv

BLEND_SCHEMA = ("mkt_flip boolean, platt_a double, platt_b double, cap_model double, "
                "cap_market double, mean_model double, mean_market double, scale_model double, "
                "scale_market double, coef_model double, coef_market double, intercept double, "
                "shrink_lambda double")

TRAINERS = {"win": train_win_model, "points": train_points_models, "blend": lambda run: train_blend(run)}


def saved(run: Run, kind: str) -> str:
    """Where the current model of a kind lies; trains and saves one only if there is none."""
    return run.once(f"saved_{kind}", lambda: ModelStore(run.spark, run.folder).current(kind) or TRAINERS[kind](run))


def win_scores(run: Run) -> DataFrame:
    """Every game scored by the saved classifier; written once a run."""
    return run.stage(lambda: score_wins(run, saved(run, "win")), "win_scores")


def scored_games(run: Run) -> DataFrame:
    """Every game with the outputs of the saved classifier and score models; written once a run."""
    def score() -> DataFrame:
        wins, points = run.together(lambda: win_scores(run), lambda: score_points(run, saved(run, "points")))
        wins = wins.select("game_id", "logit", "p_home_model")
        points = points.select("game_id", "pred_home_score", "pred_away_score")
        core, _ = build_games_core(run)
        return (core.select("game_id", "league", "season", "week", "home_team", "away_team", "y_home")
                .join(wins, "game_id", "left").join(points, "game_id", "left"))
    return run.stage(score, "scored_games")


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score every game, played or upcoming, without fitting anything that is saved already."""
    return scored_games(Run(spark, folder, "score_saved_models")).drop("league", "y_home")


# ---------------------------------------------------------------- blending

def market_rows(run: Run, scored: DataFrame) -> DataFrame:
    base = games_base(run).select("game_id", "home_moneyline", "away_moneyline")
    return (scored.join(base, "game_id", "left")
                  .withColumn("p_mkt", moneyline_prob("home_moneyline", "away_moneyline")))


def fit_blend(d: DataFrame) -> M.BlendParams:
    """Flip, Platt, caps, stacker and shrink weight on labelled validation games.

    ``d`` has y_home, season, game_id, p_home_model and p_mkt.
    """
    d = d.withColumnRenamed("p_home_model", "p_model")
    flip = bool(MJ.orient_market_frame(d).first()["flipped"])
    a, b = MJ.fit_platt(d, flip)
    d = d.withColumn("p_market_cal", F.when(F.col("p_mkt").isNotNull(),
                                            M.platt(F.col("p_mkt"), a, b, flip)))
    cap_m, cap_k = MJ.fit_caps(d, "p_model", "p_market_cal")
    st = MJ.fit_stacker(d, cap_m, cap_k)
    if st["coef_model"] is None:
        return M.BlendParams(mkt_flip=flip, platt_a=a, platt_b=b, cap_model=cap_m, cap_market=cap_k,
                             shrink_lambda=0.9)
    params = M.BlendParams(
        mkt_flip=flip, platt_a=a, platt_b=b, cap_model=cap_m, cap_market=cap_k,
        mean_model=st["mean_model"], mean_market=st["mean_market"],
        scale_model=st["scale_model"], scale_market=st["scale_market"],
        coef_model=st["coef_model"], coef_market=st["coef_market"], intercept=st["intercept"])
    blended = M.blend(d.where(F.col("p_mkt").isNotNull()).drop("p_market_cal"), params)
    held = ML.stratified_holdout(MJ.labelled_validate(blended), "y_home", "game_id", 0.3, seed=42)
    held = held.where(F.col("in_holdout"))
    lam = MJ.tune_shrink_frame(held, "p_meta", "p_market_cal").first()["lambda"]
    return M.BlendParams(**{**params.as_row(), "shrink_lambda": float(lam)})


def train_blend(run: Run) -> str:
    """Fit the blend constants to the validation season, save them and return where."""
    params = fit_blend(run.stage(lambda: market_rows(run, win_scores(run)), "blend_rows"))
    rows = run.spark.createDataFrame([params.as_row()], BLEND_SCHEMA).coalesce(1)
    return ModelStore(run.spark, run.folder).save("blend", lambda path: rows.write.json(f"{path}/constants"))


def blend_constants(run: Run, path: str) -> DataFrame:
    return run.spark.read.schema(BLEND_SCHEMA).json(f"{path}/constants")


def fit_market_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the constants that blend the saved classifier with the market."""
    run = Run(spark, folder, "fit_market_blend")
    return blend_constants(run, train_blend(run))


# ---------------------------------------------------------------- weekly predictions

def blended_games(run: Run, use_market: bool = True, shrink: float | None = None) -> DataFrame:
    """Scored games with calibrated market, blended and final probabilities, and the edge.

    Without the market the final probability is the model's own, and the other three are null.
    """
    games = scored_games(run)
    if not use_market:
        none = [F.lit(None).cast("double").alias(c) for c in ("p_market_cal", "p_meta", "edge")]
        return games.select("*", F.col("p_home_model").alias("p_final"), *none)
    params = M.BlendParams(**blend_constants(run, saved(run, "blend")).first().asDict())
    if shrink is not None:
        params = M.BlendParams(**{**params.as_row(), "shrink_lambda": float(shrink)})
    prices = market_probability(MJ.market_lines(run)).select("game_id", "p_market")
    return cut_lineage(M.blend(games.join(prices, "game_id", "left"), params, p_model="p_home_model", p_mkt="p_market"))


def predict_any_week(spark: SparkSession, folder: str, season: int = 2024, week: int | None = None, mode: str = "meta",
                     use_market: bool = True, prob_low: float = 0.10, prob_high: float = 0.90, edge_min: float = 0.05,
                     edge_max: float = 0.20, shrink: float | None = None) -> DataFrame:
    """Predict the games of a season, or of one week of it, from saved models.

    ``mode`` is "meta" to blend with the market, or "pure" for the model alone, which is also what
    ``use_market=False`` gives. ``shrink`` replaces the saved weight of the blend. ``is_overlay``
    marks games whose probabilities and edge lie within the bounds, ends included. Writes one folder
    of overlays for each week, or of picks in pure mode.
    """
    if mode not in ("meta", "pure"):
        raise ValueError(f"mode must be 'meta' or 'pure', not {mode!r}")
    run = Run(spark, folder, "predict_any_week")
    pure = mode == "pure" or not use_market
    chosen = F.col("season") == season if week is None else (F.col("season") == season) & (F.col("week") == week)
    rows = blended_games(run, not pure, shrink).where(chosen)
    overlay = (M.in_band(F.col("p_final"), prob_low, prob_high) & M.in_band(F.col("p_market_cal"), prob_low, prob_high)
               & M.in_band(F.abs("edge"), edge_min, edge_max))
    out = run.stage(rows.select(
        "game_id", "season", "week", "home_team", "away_team", "p_home_model", "p_market_cal", "p_meta", "p_final", "edge",
        "pred_home_score", "pred_away_score", overlay.alias("is_overlay")), "predictions")
    if pure:
        picks = MJ.format_picks(out, "p_home_model", "pred_home_score", "pred_away_score")
        write_weekly_csv(picks, f"{run.dir}/picks_csv", [F.desc("confidence"), "game_id"])
    else:
        write_weekly_csv(out.where("is_overlay").withColumn("size", F.abs("edge")), f"{run.dir}/overlays_csv",
                         [F.desc("size"), "game_id"])
    return out


def next_week(run: Run, season: int = 2025) -> DataFrame:
    """Scored games of the earliest week of a season that has an unplayed game."""
    games = scored_games(run).where(F.col("season") == season)
    week = games.where("y_home is null").agg(F.min("week").alias("first")).select("first").scalar()
    return games.where(F.col("week") == week)


def predict_week_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked winner picks of the next week, with projected scores."""
    run = Run(spark, folder, "predict_week_picks")
    MJ.market_lines(run)  # lines are attached (and staged) before scoring
    out = run.stage(MJ.format_picks(next_week(run), "p_home_model", "pred_home_score", "pred_away_score"), "picks")
    out = out.orderBy(F.col("confidence").desc(), "game_id")
    out.write.mode("overwrite").option("header", True).csv(f"{run.dir}/picks_csv")
    return out


def predict_week_overlays(spark: SparkSession, folder: str) -> DataFrame:
    """Games of the next week whose edge over the market lies in the overlay band."""
    run = Run(spark, folder, "predict_week_overlays")
    params = M.BlendParams(**blend_constants(run, saved(run, "blend")).first().asDict())
    prices = MJ.market_lines(run).select("game_id", moneyline_prob("home_moneyline", "away_moneyline").alias("p_mkt"))
    games = next_week(run).join(prices, "game_id", "left")
    margin = F.col("pred_home_score") - F.col("pred_away_score")
    out = M.overlay_filter(cut_lineage(M.blend(games, params, p_model="p_home_model", p_mkt="p_mkt"))).select(
        "game_id", "season", "week", "home_team", "away_team", "p_market_cal", "p_home_model", "p_meta", "p_final", "edge",
        "pred_home_score", "pred_away_score", margin.alias("pred_margin"),
        (F.col("pred_home_score") + F.col("pred_away_score")).alias("pred_total"),
        MJ.consistency(F.col("p_final"), margin).alias("consistency_flag"))
    out = run.stage(out, "overlays").orderBy(F.abs(F.col("edge")).desc(), "game_id")
    out.write.mode("overwrite").option("header", True).csv(f"{run.dir}/overlays_csv")
    return out


def overlay_returns(spark: SparkSession, folder: str) -> DataFrame:
    """What one unit on each overlay of 2024 and 2025 would have won or lost.

    The bet is on the side that the model favours over the market. Returns by week, by season and in
    total are written beside the bets.
    """
    run = Run(spark, folder, "overlay_returns")
    games = M.overlay_filter(blended_games(run)).where("season in (2024, 2025) and y_home is not null")
    out = run.stage(settle_bets(games, MJ.market_lines(run)), "bets")
    totals = out.rollup("season", "week").agg(
        F.count("*").alias("bets"), F.sum("won").alias("wins"), F.sum("profit").alias("profit"),
        F.avg("profit").alias("return_per_unit"))
    totals.coalesce(1).write.mode("overwrite").parquet(f"{run.dir}/returns")
    return out


def settle_bets(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Settle one unit on the side with the positive edge of each game (edge, y_home) at its moneyline.

    Games without a price for that side are left out; a price of 0 is none.
    """
    home = F.col("edge") > 0
    bets = (games.select("game_id", "season", "week", "edge", "y_home").join(lines.select("game_id", "home_moneyline", "away_moneyline"), "game_id")
            .withColumn("moneyline", F.when(home, F.col("home_moneyline")).otherwise(F.col("away_moneyline")))
            .where("moneyline != 0 and not isnan(moneyline)"))
    won = (F.col("y_home") == F.when(home, 1.0).otherwise(0.0)).cast("int")
    price = F.col("moneyline")
    profit = F.when(won == 0, -1.0).when(price > 0, price / 100).otherwise(-100 / price)
    return bets.select("game_id", "season", "week", F.when(home, "home").otherwise("away").alias("side"), "edge", "moneyline",
                       won.alias("won"), profit.alias("profit"))


def season_outlook(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """Expected final wins of every team of a season, and its chance of the best record of its league.

    Writes the probability used for each unplayed game.
    """
    run = Run(spark, folder, "season_outlook")
    games = scored_games(run).where(F.col("season") == season)
    games.where("y_home is null").select("game_id", "league", "week", "home_team", "away_team", "p_home_model") \
        .write.mode("overwrite").parquet(f"{run.dir}/open_games")
    return run.stage(outlook(games), "season_outlook")


# ---------------------------------------------------------------- evaluation

def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "holdout_evaluation")
    d = market_rows(run, win_scores(run)).where(F.col("split").isNotNull() & F.col("y_home").isNotNull())
    parts = []
    for source, p in (("model", "p_home_model"), ("market", "p_mkt")):
        m = E.classification_metrics(d, ["split"], "y_home", p)
        a = E.roc_auc(d.where(F.col(p).isNotNull()), ["split"], "y_home", p).select("split", "auc")
        parts.append(m.join(a, "split", "left").withColumn("source", F.lit(source)))
    out = parts[0].unionByName(parts[1]).select("split", "source", "n", "log_loss", "brier",
                                                "accuracy", "auc")
    valid = d.where(F.col("split") == "validate")
    E.skill_vs_market(valid, ["split"], "y_home", "p_home_model", "p_mkt") \
        .write.mode("overwrite").parquet(f"{run.dir}/skill_vs_market")
    E.reliability_table(valid, "y_home", "p_home_model") \
        .write.mode("overwrite").parquet(f"{run.dir}/reliability_table")
    return out
