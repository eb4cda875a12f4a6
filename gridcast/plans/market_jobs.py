"""Market, calibration and evaluation jobs driven by schedule lines.

These jobs score the bookmaker-implied probabilities themselves, and exercise
every calibration and blending step with two line-derived forecasts:
``p_model`` from the spread and ``p_mkt`` from de-vigged moneylines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import clamp, round1_half_even
from gridcast.functions.probability import (log_loss_term, logit, moneyline_prob, sigmoid,
                                            spread_prob)
from gridcast.operators import evaluate as E
from gridcast.operators import market as M
from gridcast.operators import modeling as ML
from gridcast.operators.panel import exact_percentiles
from gridcast.operators.schedule import market_probability as market_prob
from gridcast.plans.games import games_base, split_of
from gridcast.plans.run import Run
from gridcast.session import output_dir
from gridcast.sources.export import write_weekly_csv

VALIDATE_SEASON = 2023

# Saved blend constants of the shipped model (flip, Platt a/b, logit caps, stacker
# means, scales, coefficients with the model first, intercept, shrink weight).
SAVED_BLEND = M.BlendParams(
    mkt_flip=False, platt_a=0.9225095618, platt_b=0.0339054576,
    cap_model=2.5, cap_market=2.5,
    mean_model=0.1743773620, mean_market=0.2207559948,
    scale_model=1.8961364824, scale_market=0.7375662477,
    coef_model=1.7903258902, coef_market=0.3050061185,
    intercept=0.3531548720, shrink_lambda=0.96)

# Saved temperature of the shipped classifier.
SAVED_TEMPERATURE = 1.8841084242

TILT_POINTS = 3.0  # points of margin per unit of (p - 0.5) when tilting projections


def line_forecasts(run: Run) -> DataFrame:
    """Game table rows with the spread forecast p_model and moneyline forecast p_mkt."""
    base = games_base(run)
    return base.select(
        "game_id", "league", "season", "week", "home_team", "away_team", "home_score",
        "away_score", "y_home", "spread_line", "total_line", "home_moneyline", "away_moneyline",
        split_of().alias("split"),
        spread_prob("spread_line").alias("p_model"),
        moneyline_prob("home_moneyline", "away_moneyline").alias("p_mkt"))


def labelled_validate(df: DataFrame) -> DataFrame:
    return df.where((F.col("season") == VALIDATE_SEASON) & F.col("y_home").isNotNull())


# ---------------------------------------------------------------- odds

def flatten_odds(spark: SparkSession, folder: str) -> DataFrame:
    return M.flatten_odds(Run(spark, folder, "flatten_odds").feeds.odds_events)


def line_movement(spark: SparkSession, folder: str) -> DataFrame:
    """First and last quote of every bookmaker for every fixture, and the move between them."""
    return M.line_movement(Run(spark, folder, "line_movement").feeds.odds_events)


def match_odds(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "match_odds").feeds
    return M.match_odds(f.games_reg, M.flatten_odds(f.odds_events), f.teams)


def market_lines(run: Run) -> DataFrame:
    """REG keep_last games with lines filled from matched quotes (staged table)."""
    f = run.feeds
    matched = M.match_odds(f.games_reg, M.flatten_odds(f.odds_events), f.teams)
    return run.stage(M.attach_market(f.games_reg, matched), "games_with_lines")


def attach_market(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "attach_market")
    return market_lines(run).select("game_id", *M.LINE_FIELDS, "line_source")


# ---------------------------------------------------------------- metrics

def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "classification_metrics")).where(F.col("split").isNotNull())
    model = E.classification_metrics(d.withColumn("source", F.lit("model")), ["split", "source"],
                                     "y_home", "p_model")
    market = E.classification_metrics(d.withColumn("source", F.lit("market")), ["split", "source"],
                                      "y_home", "p_mkt")
    return model.unionByName(market)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "roc_auc"))
    return E.roc_auc(d, ["season"], "y_home", "p_model")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "regression_metrics"))
    d = d.where(F.col("y_home").isNotNull() & F.col("split").isNotNull()
                & F.col("spread_line").isNotNull() & F.col("total_line").isNotNull())
    d = d.select("split", ((F.col("total_line") - F.col("spread_line")) / 2).alias("ph"),
                 ((F.col("total_line") + F.col("spread_line")) / 2).alias("pa"),
                 "home_score", "away_score")
    d = d.select("*", (F.col("ph") - F.col("pa")).alias("pm"),
                 (F.col("home_score") - F.col("away_score")).alias("am"))
    return E.regression_metrics(d, ["split"], {"home": ("ph", "home_score"),
                                               "away": ("pa", "away_score"),
                                               "margin": ("pm", "am")})


def reliability_table(spark: SparkSession, folder: str) -> DataFrame:
    return E.reliability_table(line_forecasts(Run(spark, folder, "reliability")), "y_home", "p_model")


def skill_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "skill_vs_market")).where(F.col("split").isNotNull())
    return E.skill_vs_market(d, ["split"], "y_home", "p_model", "p_mkt")


def market_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "market_baseline"))
    d = d.where(F.col("y_home").isNotNull() & F.col("home_moneyline").isNotNull()
                & F.col("away_moneyline").isNotNull() & (F.col("home_moneyline") != 0)
                & (F.col("away_moneyline") != 0))
    m = E.classification_metrics(d, ["season"], "y_home", "p_mkt").withColumnRenamed("n", "n_games")
    a = E.roc_auc(d, ["season"], "y_home", "p_mkt").select("season", "auc")
    return m.join(a, "season", "left")


def probability_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "probability_summary")
    base = games_base(run)
    n, found = exact_percentiles(market_prob(base), F.col("p_market"), [0.01, 0.10, 0.50, 0.90, 0.99])
    return spark.createDataFrame([(n, *found)], "n bigint, p01 double, p10 double, p50 double, p90 double, p99 double")


# ---------------------------------------------------------------- calibration and blending

def orient_market_frame(d: DataFrame) -> DataFrame:
    """One row: validation rows with a market price, their AUC, and whether to flip."""
    v = labelled_validate(d).where(F.col("p_mkt").isNotNull())
    auc = E.roc_auc(v.withColumn("_g", F.lit(1)), ["_g"], "y_home", "p_mkt").select("auc").scalar()
    n = v.select(F.count(F.lit(1)).cast("long")).scalar()
    return (d.sparkSession.range(1)
             .select(n.alias("n"), auc.alias("auc"))
             .withColumn("flipped", F.coalesce(F.col("auc") < 0.5, F.lit(False))))


def orient_market(spark: SparkSession, folder: str) -> DataFrame:
    return orient_market_frame(line_forecasts(Run(spark, folder, "orient_market")))


def fit_platt(d: DataFrame, flip: bool) -> tuple[float, float]:
    """Platt constants on validation rows: L2 on the slope with inverse strength 1."""
    v = labelled_validate(d).where(F.col("p_mkt").isNotNull())
    q = F.when(F.lit(flip), 1.0 - F.col("p_mkt")).otherwise(F.col("p_mkt"))
    v = v.select("y_home", logit(q).alias("_z"))
    pos, neg = ML.class_counts(v, "y_home")
    if pos == 0 or neg == 0:
        return 1.0, 0.0
    (a,), b = ML.fit_logistic(v, ["_z"], "y_home", l2_total=1.0)
    return a, b


def platt_calibration(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "platt_calibration"))
    flip = bool(orient_market_frame(d).first()["flipped"])
    a, b = fit_platt(d, flip)
    out = d.where(F.col("p_mkt").isNotNull())
    return out.select("game_id", "p_mkt", M.platt(F.col("p_mkt"), a, b, flip).alias("p_market_cal"),
                      F.lit(a).alias("platt_a"), F.lit(b).alias("platt_b"))


def fit_caps(d: DataFrame, p_model: str, p_cal: str) -> tuple[float, float]:
    """99th percentile of |logit| on labelled validation rows, held in [2.5, 8]."""
    v = labelled_validate(d)
    tops = [exact_percentiles(v, F.abs(logit(F.col(p))), [0.99])[1][0] for p in (p_model, p_cal)]
    cap_m, cap_k = (4.0 if top is None else min(max(top, 2.5), 8.0) for top in tops)
    return cap_m, cap_k


def calibrated(run: Run) -> tuple[DataFrame, bool, float, float]:
    d = line_forecasts(run)
    flip = bool(orient_market_frame(d).first()["flipped"])
    a, b = fit_platt(d, flip)
    d = d.withColumn("p_market_cal", F.when(F.col("p_mkt").isNotNull(),
                                            M.platt(F.col("p_mkt"), a, b, flip)))
    return d, flip, a, b


def capped_logits(spark: SparkSession, folder: str) -> DataFrame:
    d, _, _, _ = calibrated(Run(spark, folder, "capped_logits"))
    cap_m, cap_k = fit_caps(d, "p_model", "p_market_cal")
    return d.select("game_id", M.capped_logit(F.col("p_model"), cap_m).alias("z_model"),
                    M.capped_logit(F.col("p_market_cal"), cap_k).alias("z_market"),
                    F.lit(cap_m).alias("cap_model"), F.lit(cap_k).alias("cap_market"))


def fit_stacker(d: DataFrame, cap_m: float, cap_k: float, p_model: str = "p_model",
                p_cal: str = "p_market_cal") -> dict:
    """Stacker on the 70% of labelled validation rows outside the holdout."""
    v = labelled_validate(d)
    v = ML.stratified_holdout(v, "y_home", "game_id", 0.3, seed=42)
    v = v.where(~F.col("in_holdout")).select(
        "y_home", M.capped_logit(F.col(p_model), cap_m).alias("zm"),
        M.capped_logit(F.col(p_cal), cap_k).alias("zk"))
    v = v.where(F.col("zm").isNotNull() & F.col("zk").isNotNull())
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.avg("zm").alias("mm"), F.avg("zk").alias("mk"),
                  F.stddev_pop("zm").alias("sm"), F.stddev_pop("zk").alias("sk")).first()
    n = int(stats["n"])
    out = {"n_train": n, "mean_model": stats["mm"], "mean_market": stats["mk"],
           "scale_model": (stats["sm"] or 1.0) if n else None,
           "scale_market": (stats["sk"] or 1.0) if n else None,
           "coef_model": None, "coef_market": None, "intercept": None}
    if n == 0:
        return out
    pos, neg = ML.class_counts(v, "y_home")
    if pos == 0 or neg == 0:
        return out
    v = v.select("y_home", ((F.col("zm") - out["mean_model"]) / out["scale_model"]).alias("a"),
                 ((F.col("zk") - out["mean_market"]) / out["scale_market"]).alias("b"))
    (cm, ck), b0 = ML.fit_logistic(v, ["a", "b"], "y_home", l2_total=1.0)
    out.update(coef_model=cm, coef_market=ck, intercept=b0)
    return out


def stack_models(spark: SparkSession, folder: str) -> DataFrame:
    d, _, _, _ = calibrated(Run(spark, folder, "stack_models"))
    cap_m, cap_k = fit_caps(d, "p_model", "p_market_cal")
    s = fit_stacker(d, cap_m, cap_k)
    return spark.createDataFrame([s], "n_train bigint, mean_model double, mean_market double, "
                                      "scale_model double, scale_market double, coef_model double, "
                                      "coef_market double, intercept double").select(
        "n_train", "mean_model", "mean_market", "scale_model", "scale_market", "coef_model",
        "coef_market", "intercept")


def tune_shrink_frame(d: DataFrame, p_a: str, p_b: str, steps: int = 200,
                      default: float = 0.9) -> DataFrame:
    """Grid search of lambda in [0, 1] for the least log loss of lambda*a + (1-lambda)*b.

    The grid is generated per row and summed map-side (partial aggregation),
    so rows are never gathered; ties go to the smallest lambda.
    """
    v = labelled_validate(d).where(F.col(p_a).isNotNull() & F.col(p_b).isNotNull())
    lam = (F.col("_i") / float(steps))
    g = v.select("y_home", p_a, p_b, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_i"))
    q = lam * F.col(p_a) + (1.0 - lam) * F.col(p_b)
    losses = g.groupBy("_i").agg(F.avg(log_loss_term(F.col("y_home"), q, 1e-7)).alias("loss"),
                                 F.count(F.lit(1)).alias("n"))
    best = losses.agg(F.min_by(F.struct("_i", "loss", "n"), F.struct("loss", "_i")).alias("b"))
    n = v.select(F.count(F.lit(1)).cast("long")).scalar()
    picked = best.select(
        F.coalesce(F.col("b._i") / float(steps), F.lit(default)).alias("lambda"),
        F.col("b.loss").alias("log_loss"), n.alias("n_rows"))
    return picked


def tune_shrink(spark: SparkSession, folder: str) -> DataFrame:
    return tune_shrink_frame(line_forecasts(Run(spark, folder, "tune_shrink")), "p_model", "p_mkt")


def blend_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "blend_probabilities")).where(F.col("p_model").isNotNull())
    return M.blend(d, SAVED_BLEND).select("game_id", "p_model", "p_market_cal", "p_meta",
                                          "p_final", "edge")


def overlays(spark: SparkSession, folder: str) -> DataFrame:
    d = line_forecasts(Run(spark, folder, "overlays")).where(F.col("p_model").isNotNull())
    b = M.overlay_filter(M.blend(d, SAVED_BLEND))
    return b.select("game_id", "season", "week", "home_team", "away_team", "p_market_cal",
                    "p_model", "p_meta", "edge").orderBy(F.abs(F.col("edge")).desc(), "game_id")


# ---------------------------------------------------------------- temperatures and scoring

def spread_logit(d: DataFrame) -> DataFrame:
    return d.withColumn("z", -F.col("spread_line") / 6.0)


def fit_temperature(spark: SparkSession, folder: str) -> DataFrame:
    d = labelled_validate(spread_logit(line_forecasts(Run(spark, folder, "fit_temperature"))))
    r = ML.fit_temperature(d, "z", "y_home")
    return spark.createDataFrame([(r["temperature"], r["log_loss"], r["n_rows"])],
                                 "temperature double, log_loss double, n_rows bigint")


def fit_temperature_bounded(spark: SparkSession, folder: str) -> DataFrame:
    d = labelled_validate(spread_logit(line_forecasts(Run(spark, folder, "fit_temperature_b"))))
    r = ML.fit_temperature_bounded(d, "z", "y_home")
    return spark.createDataFrame([(r["temperature"], r["n_rows"])], "temperature double, n_rows bigint")


def score_logits(df: DataFrame, z: str, temperature, lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    t = temperature if not isinstance(temperature, (int, float)) else F.lit(float(temperature))
    return df.withColumn("p_home_model", clamp(sigmoid(F.col(z) / t), lo, hi))


def score_games(spark: SparkSession, folder: str) -> DataFrame:
    d = spread_logit(line_forecasts(Run(spark, folder, "score_games"))).where(F.col("z").isNotNull())
    return score_logits(d, "z", SAVED_TEMPERATURE).select("game_id", F.col("z").alias("logit"),
                                                          "p_home_model")


# ---------------------------------------------------------------- picks

def tilt(margin, p) -> F.Column:
    return margin + TILT_POINTS * (p - 0.5)


def consistency(p, margin) -> F.Column:
    """'DISAGREE' when a confident probability and the projected margin point apart."""
    return (F.when(((p >= 0.65) & (margin < 0)) | ((p <= 0.35) & (margin > 0)), "DISAGREE")
             .otherwise(""))


def consistency_flag(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "consistency_flag")
    d = market_prob(games_base(run))
    d = d.where(F.col("p_market").isNotNull() & F.col("margin").isNotNull())
    pm = tilt(F.col("margin"), F.col("p_market"))
    return d.select("game_id", F.col("p_market").alias("p"), pm.alias("pred_margin"),
                    consistency(F.col("p_market"), pm).alias("consistency_flag"))


PICK_COLUMNS = ["game_id", "season", "week", "home_team", "away_team", "p_home_model",
                "p_away_model", "home_prob_pct", "away_prob_pct", "winner_pred", "confidence",
                "pred_home_score", "pred_away_score", "pred_margin", "pred_total",
                "consistency_flag"]


def format_picks(df: DataFrame, p: str, home: str, away: str) -> DataFrame:
    """Ranked picks: percentages, winner, confidence, rounded and tilted projections."""
    pc, h, a = F.col(p), F.col(home), F.col(away)
    tilted = tilt(h - a, pc)
    return df.select(
        "game_id", "season", "week", "home_team", "away_team",
        pc.alias("p_home_model"), (1.0 - pc).alias("p_away_model"),
        round1_half_even(pc * 100.0).alias("home_prob_pct"),
        round1_half_even((1.0 - pc) * 100.0).alias("away_prob_pct"),
        F.when(pc >= 0.5, F.col("home_team")).otherwise(F.col("away_team")).alias("winner_pred"),
        (2.0 * F.abs(pc - 0.5)).alias("confidence"),
        round1_half_even(h).alias("pred_home_score"),
        round1_half_even(a).alias("pred_away_score"),
        round1_half_even(tilted).alias("pred_margin"),
        round1_half_even(h + a).alias("pred_total"),
        consistency(pc, tilted).alias("consistency_flag"))


def picks_frame(run: Run) -> DataFrame:
    d = market_prob(games_base(run)).where(
        F.col("p_market").isNotNull() & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    return format_picks(d, "p_market", "home_score", "away_score")


def picks(spark: SparkSession, folder: str) -> DataFrame:
    return picks_frame(Run(spark, folder, "picks")).orderBy(F.col("confidence").desc(), "game_id")


def export_weekly(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write picks as one sorted CSV folder per season and week; report rows per week.

    Rewrites replace the weeks being written in ``out_path`` (a stable folder
    under the shared output area by default).
    """
    path = out_path or output_dir(spark, "exports", "weekly_picks")
    rows = picks_frame(Run(spark, folder, "export_weekly"))
    return write_weekly_csv(rows, path, [F.col("confidence").desc(), F.col("game_id")])


# ---------------------------------------------------------------- splits and scaling

def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    d = labelled_validate(line_forecasts(Run(spark, folder, "stratified_split")))
    out = ML.stratified_holdout(d.select("game_id", "y_home"), "y_home", "game_id", 0.3, seed=42)
    return out.select("game_id", "y_home", "in_holdout")


def impute_scale(spark: SparkSession, folder: str) -> DataFrame:
    run = Run(spark, folder, "impute_scale")
    base = games_base(run)  # temp/wind here are already filled; take the raw schedule values
    raw = run.feeds.latest_schedule.select("game_id", "temp", "wind", "spread_line", "total_line")
    d = base.select("game_id", "season").join(raw, "game_id", "left")
    cols = ["temp", "wind", "spread_line", "total_line"]
    lo, hi = 2018, 2022
    model = ML.fit_impute_scale(d.where(F.col("season").between(lo, hi)), cols)
    model.save(spark, f"{run.dir}/impute_scale_params")
    names = {"temp": "temp_z", "wind": "wind_z", "spread_line": "spread_z", "total_line": "total_z"}
    return d.select("game_id", *[e.alias(names[c]) for c, e in zip(cols, model.columns())])
