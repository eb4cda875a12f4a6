"""The game table with its model inputs, and the training of win and score models."""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import clamp
from gridcast.functions.probability import sigmoid
from gridcast.operators import evaluate as E
from gridcast.operators import injuries as INJ
from gridcast.operators import market as M
from gridcast.operators import modeling as ML
from gridcast.operators import quarterback as QB
from gridcast.operators import schedule as S
from gridcast.operators import vocab as V
from gridcast.operators.form import rest_travel, win_rates
from gridcast.operators.inputs import InputScaler, WeeklyMoments, gated_gaps
from gridcast.plans import features as FT
from gridcast.plans import market_jobs as MJ
from gridcast.plans import team_features as T_
from gridcast.plans.games import SPLITS, build_games_core, split_of
from gridcast.plans.run import Run
from gridcast.plans.store import ModelStore, read_if_present

TW = ["season", "week", "team"]
ID_COLS = list(V.ID_COLUMNS)
RIDGE_PENALTY = 10.0  # on the squared weights, beside the mean squared error
PROB_LO, PROB_HI = 0.02, 0.98
# L1 strengths tried for the win classifier. Hundreds of inputs face a few hundred games, and an L1
# penalty lets the few that matter keep their weight.
REG_GRID = [0.03, 0.05, 0.08, 0.13]

CONTEXT_FEATURES = (["rest_diff", "is_div", "is_prime", "temp", "wind"]
                    + [f"roof_{c}" for c in S.ROOF_CATEGORIES]
                    + [f"surface_{c}" for c in S.SURFACE_CATEGORIES]
                    + ["precip", "snow", "altitude_flag", "tz_travel_away", "east_travel_away",
                       "west_travel_away"])
MATCHUP_FEATURES = FT.MATCHUP_COLUMNS + ["upset_propensity"]
REST_FEATURES = ["rest_days", "short_week", "bye_prev", "tz_travel", "is_road"]
INJURY_FEATURES = [f"out_doubtful_{u.lower()}" for u in INJ.UNITS] + ["out_doubtful_total"]
WIN_FEATURES = ["win_pct_to_date", "win_pct_l4", "win_pct_l8", "win_pct_trend"]
GAME_FEATURES = CONTEXT_FEATURES + MATCHUP_FEATURES
TEAM_FEATURES = ([f"{c}_{s}" for c in T_.FORM_COLUMNS for s in T_.FORM_MEASURES] + WIN_FEATURES
                 + REST_FEATURES + INJURY_FEATURES)
PASSER_FEATURES = QB.QB_FORM_COLUMNS + ["qb_changed"]
SIDE_FEATURES = TEAM_FEATURES + PASSER_FEATURES
# Circumstances that may make a gap between the sides count for more or less.
GATES = ["rest_diff", "is_div", "is_prime", "wind"]


# ---------------------------------------------------------------- game rows

def _block(columns: list[str]) -> Column:
    """Columns as one array of doubles, NaN as null."""
    return F.array(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in columns])


def whole(column: str, size: int) -> Column:
    """An array column, or as many nulls where it is null."""
    return F.coalesce(column, F.array_repeat(F.lit(None).cast("double"), size))


def side_inputs(run: Run) -> DataFrame:
    """Per team-week, the pre-game inputs of a side in one array, and those the matchups read by name."""
    f = run.feeds
    form = T_.form_arrays(run, T_.FORM_COLUMNS)
    wins = win_rates(S.games_to_teams(f.games_reg))
    side = FT.merge_side_tables([form.join(wins, TW, "left"), INJ.injury_counts(f.injuries, f.teams),
                                 rest_travel(f.games_reg, f.teams)])
    form_size = len(T_.FORM_COLUMNS) * len(T_.FORM_MEASURES)
    return side.select(*TW, *T_.form_columns(T_.FORM_COLUMNS, FT.MATCHUP_INPUTS),
                       F.concat(whole("form", form_size), _block(TEAM_FEATURES[form_size:])).alias("team_inputs"))


def listed_passers(run: Run) -> DataFrame:
    """Per game, the pre-game inputs of the listed passer of each side in an array."""
    f = run.feeds
    passers = QB.listed_form(f.passer_weeks, QB.listed_starters(f.games_reg)).select(
        "game_id", "side", _block(PASSER_FEATURES).alias("passer"))
    return passers.groupBy("game_id").agg(*[F.first(F.when(F.col("side") == s, F.col("passer")), ignorenulls=True)
                                            .alias(f"{s}_passer") for s in ("home", "away")])


def games_with_context(run: Run) -> DataFrame:
    """The game table with filled identities, market lines, weather, venue and travel."""
    f = run.feeds
    core, _ = build_games_core(run)
    ids = FT.backfilled_ids(run)
    lines = MJ.market_lines(run).select("game_id", *M.LINE_FIELDS, "line_source")
    ctx = S.travel_flags(S.weather_flags(S.one_hot_roof_surface(f.games_reg), f.teams), f.teams)
    ctx = ctx.select("game_id", *[c for c in CONTEXT_FEATURES
                                  if c not in ("rest_diff", "is_div", "is_prime", "temp", "wind")])
    games = core.drop("home_qb_idx", "away_qb_idx", "home_coach_idx", "away_coach_idx")
    return games.join(ids, "game_id", "left").join(lines, "game_id", "left").join(ctx, "game_id", "left")


def game_rows_frame(run: Run) -> DataFrame:
    """One row per game: labels, ids, lines, context, matchups and the model inputs of both sides.

    The inputs of a side stand in one array, so each game joins two narrow team-week rows.
    """
    side, passers, games = run.together(
        lambda: run.stage(lambda: side_inputs(run), "side_inputs"),
        lambda: run.stage(lambda: listed_passers(run), "listed_passers"),
        lambda: run.stage(lambda: games_with_context(run), "games_with_context"))
    games = games.join(passers, "game_id", "left")
    rows = FT.join_sides(games, side)
    rows = rows.select("*", *[e.alias(k) for k, e in (FT.matchup_columns() | FT.upset_columns()).items()])

    blocks = [F.concat(whole(f"{s}_team_inputs", len(TEAM_FEATURES)), whole(f"{s}_passer", len(PASSER_FEATURES)))
              .alias(f"{s}_block") for s in ("home", "away")]
    return rows.select(*games.drop("home_passer", "away_passer").columns, *MATCHUP_FEATURES,
                       _block(GAME_FEATURES).alias("game_block"), *blocks, split_of().alias("split"))


def game_rows_table(run: Run) -> DataFrame:
    return run.stage(lambda: game_rows_frame(run), "game_rows")


def feature_lists() -> dict[str, list[str]]:
    """GAME (context and matchups) and each side's pre-game block, in a fixed order.

    Outcomes, predictions, market lines and ids never enter a block.
    """
    return {"game": GAME_FEATURES, **{side: [f"{side}_{c}" for c in SIDE_FEATURES] for side in ("home", "away")}}


def write_feature_names(run: Run) -> None:
    """Write what stands where in the blocks, beside the table that has them."""
    rows = [(b, i, c) for b, cols in feature_lists().items() for i, c in enumerate(cols)]
    run.spark.createDataFrame(rows, "block string, position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{run.dir}/feature_names")


def game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model-ready game table, written once, with the names of the inputs beside it."""
    run = Run(spark, folder, "game_rows")
    write_feature_names(run)
    return game_rows_table(run)


def feature_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per game, the GAME, HOME and AWAY feature blocks as arrays in a fixed order."""
    run = Run(spark, folder, "feature_blocks")
    write_feature_names(run)
    return game_rows_table(run).select("game_id", *[f"{b}_block" for b in feature_lists()])


def listed_starter_form(spark: SparkSession, folder: str) -> DataFrame:
    """Form and change flag of each side's listed passer, known before the game."""
    run = Run(spark, folder, "listed_starter_form")
    core, _ = build_games_core(run, check=False)
    form = QB.listed_form(run.feeds.passer_weeks, QB.listed_starters(run.feeds.games_reg))
    return form.join(core.select("game_id"), "game_id", "left_semi")


def missing_by_split(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per (split, side, feature): games, games without a label, and games that lack the feature.

    `rows` has split, y_home and the arrays home and away, whose entries `names` names.
    """
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("inputs")) for s in ("home", "away")]))
    entries = rows.select("split", "y_home", sides).select("split", "y_home", "side", F.posexplode("inputs").alias("place", "x"))
    counts = entries.groupBy("split", "side", "place").agg(
        F.count("*").alias("n_games"), F.count_if(F.col("y_home").isNull()).alias("n_dropped"),
        F.count_if(F.col("x").isNull()).alias("n_missing"))
    feature = F.get(F.lit(names), F.col("place")).alias("feature")
    return counts.select("split", "side", feature, "n_games", "n_dropped", "n_missing",
                         (F.col("n_missing") / F.col("n_games")).alias("missing_rate"))


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many games of each split fitting drops, and how often each input of a side is missing.

    The median share of missing inputs per game is written beside the counts.
    """
    run = Run(spark, folder, "feature_coverage")
    # The direction of travel is known exactly where its distance is.
    distance = F.lit(SIDE_FEATURES.index("tz_travel"))
    blocks = [F.concat(f"{s}_block", F.array_repeat(F.get(f"{s}_block", distance), 2)).alias(s) for s in ("home", "away")]
    rows = run.stage(lambda: game_rows_table(run).select("split", "y_home", *blocks), "side_inputs_by_game")
    inputs = F.concat("home", "away")
    share = F.size(F.filter(inputs, lambda x: x.isNull())) / F.size(inputs)
    rows.groupBy("split").agg(F.median(share).alias("median_missing_share")) \
        .write.mode("overwrite").parquet(f"{run.dir}/missing_per_game")
    return missing_by_split(rows, [*SIDE_FEATURES, "east_travel", "west_travel"])


# ---------------------------------------------------------------- inputs of the fits

def model_rows(run: Run) -> DataFrame:
    """Labels, tokens and all inputs of every game in one array; written once a run."""
    columns = ["game_id", "season", "week", "split", "y_home", "home_score", "away_score",
               *dict.fromkeys(token for _, token in V.ID_COLUMNS.values())]
    inputs = F.concat(*[f"{b}_block" for b in feature_lists()])
    return run.stage(lambda: game_rows_table(run).select(*columns, inputs.alias("inputs")), "model_rows")


def input_names() -> list[str]:
    return sum(feature_lists().values(), [])


def train_scaler(run: Run) -> InputScaler:
    """Fill values and scales from the labelled games of the training seasons."""
    lo, hi = SPLITS["train"]

    def fit() -> InputScaler:
        rows = model_rows(run).where(F.col("y_home").isNotNull() & F.col("season").between(lo, hi))
        moments = WeeklyMoments.of(rows, len(input_names()))
        return moments.scaler([True] * len(moments.weeks))
    return run.once("train_scaler", fit)


def win_inputs(rows: DataFrame, scaler: InputScaler) -> DataFrame:
    """Replace `inputs` by two vectors: `scaled`, and `gated`, the gaps between the sides times each gate."""
    gated = gated_gaps("inputs", [GAME_FEATURES.index(c) for c in GATES], len(GAME_FEATURES), len(SIDE_FEATURES))
    return (rows.withColumn("inputs", scaler.scaled())
            .withColumns({"scaled": array_to_vector("inputs"), "gated": array_to_vector(gated)}).drop("inputs"))


def id_pipeline(reg: float, gated: bool = False) -> Pipeline:
    """Logistic regression on scaled inputs and one-hot ids, with an L1 penalty.

    With `gated` it also reads the gaps between the sides times the gates.
    """
    encoded = [f"{c}_oh" for c in ID_COLS]
    sizes = {"scaled": len(input_names())} | ({"gated": len(GATES) * len(SIDE_FEATURES)} if gated else {})
    return Pipeline(stages=[
        *[VectorSizeHint(inputCol=name, size=size, handleInvalid="optimistic") for name, size in sizes.items()],
        OneHotEncoder(inputCols=ID_COLS, outputCols=encoded, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=[*sizes, *encoded], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="y_home", regParam=reg, elasticNetParam=1.0,
                           standardization=False, maxIter=100, tol=1e-7)])


def with_logit(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the home-win log-odds to rows that have scaled inputs and ids."""
    out = model.transform(rows).withColumn("logit", vector_to_array("rawPrediction")[1])
    return out.select(*rows.columns, "logit")


# ---------------------------------------------------------------- training

def clearly_better(games: DataFrame, plain: Column, other: Column) -> bool:
    """Whether the log-odds `other` lower log loss by more than the standard error of that gain.

    `games` has the outcome y_home. A gain within its error is taken for chance.
    """
    def loss(logit: Column) -> Column:
        return F.log1p(F.exp(-F.abs(logit))) + F.greatest(logit, F.lit(0.0)) - F.col("y_home") * logit

    gain = loss(plain) - loss(other)
    found = games.agg(F.avg(gain).alias("mean"), (F.stddev_samp(gain) / F.sqrt(F.count(gain))).alias("error")).first()
    return found["error"] is not None and found["mean"] > found["error"]


def train_win_model(run: Run) -> str:
    """Fit the win classifier, save it and return where.

    Penalty and temperature are chosen on 2023 by log loss. Gated gaps are read if the best model with them
    is clearly better there than the best one without. Every trial is written beside the model.
    """
    store = ModelStore(run.spark, run.folder)
    rows = model_rows(run)
    scaler, before = train_scaler(run), store.current("win")
    vocab = V.build_vocab(rows) if before is None else V.extend_vocab(run.spark.read.parquet(f"{before}/vocab"), rows)
    vocab = run.stage(vocab, "model_vocab")
    labelled = V.encode_ids(rows, vocab).where("y_home is not null and split in ('train', 'validate')")
    ready = run.stage(win_inputs(labelled.select("split", "y_home", *ID_COLS, "inputs"), scaler), "win_training_rows")

    def fit(trial: tuple[bool, float]) -> tuple[float, bool, float, float, PipelineModel]:
        gated, reg = trial
        model = id_pipeline(reg, gated).fit(ready.where("split = 'train'"))
        found = ML.fit_temperature(with_logit(model, ready.where("split = 'validate'")), "logit", "y_home")
        return found["log_loss"] if found["temperature"] else float("inf"), gated, reg, found["temperature"] or 1.0, model

    tried = run.together(*[partial(fit, (gated, reg)) for gated in (False, True) for reg in REG_GRID])
    best, other = (min((x for x in tried if x[1] == gated), key=lambda x: x[:3]) for gated in (False, True))
    both = with_logit(other[-1], with_logit(best[-1], ready.where("split = 'validate'")).withColumnRenamed("logit", "plain"))
    if other[0] < best[0] and clearly_better(both, F.col("plain") / best[3], F.col("logit") / other[3]):
        best = other
    loss, gated, reg, temperature, model = best

    def write(path: str) -> None:
        model.write().save(f"{path}/pipeline")
        scaler.save(run.spark, f"{path}/scaler", input_names())
        vocab.coalesce(1).write.parquet(f"{path}/vocab")
        run.spark.createDataFrame([(float(temperature), reg, gated, loss)],
                                  "temperature double, reg double, gated boolean, log_loss double") \
            .coalesce(1).write.json(f"{path}/calibration")
        run.spark.createDataFrame([x[:4] for x in tried], "log_loss double, gated boolean, reg double, temperature double") \
            .coalesce(1).write.parquet(f"{path}/trials")
    return store.save("win", write)


def train_points_models(run: Run) -> str:
    """Fit ridge models of home and away points, save them and return where."""
    scaler = train_scaler(run)
    ready = run.stage(model_rows(run).where("y_home is not null and split = 'train'")
                      .select("home_score", "away_score", scaler.vector().alias("scaled")), "score_training_rows")
    moments = ready.agg(*[f(f"{side}_score").alias(f"{side}_{n}") for side in ("home", "away")
                          for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first().asDict()

    def write(path: str) -> None:
        for side in ("home", "away"):
            # the solver scales the label to deviation 1, and the penalty with it
            LinearRegression(featuresCol="scaled", labelCol=f"{side}_score", solver="normal", standardization=False,
                             regParam=RIDGE_PENALTY * (moments[f"{side}_sd"] or 1.0)).fit(ready).write().save(f"{path}/{side}")
        scaler.save(run.spark, f"{path}/scaler", input_names())
        run.spark.createDataFrame([(json.dumps(moments),)], "value string").coalesce(1).write.text(f"{path}/labels")
    return ModelStore(run.spark, run.folder).save("points", write)


# ---------------------------------------------------------------- scoring

def score_wins(run: Run, path: str) -> DataFrame:
    """Log-odds and calibrated probability of every game from a saved classifier.

    Tokens outside its vocabularies get the id of unknown ones. A missing temperature counts as 1.
    """
    spark = run.spark
    rows = V.encode_ids(model_rows(run), spark.read.parquet(f"{path}/vocab"))
    rows = win_inputs(rows.select("game_id", "season", "week", "split", "y_home", *ID_COLS, "inputs"),
                      InputScaler.load(spark, f"{path}/scaler"))
    saved = read_if_present(spark, f"{path}/calibration", "temperature double")
    temperature = (saved.first() or [None])[0] if saved is not None else None
    scored = with_logit(PipelineModel.load(f"{path}/pipeline"), rows).drop("scaled", "gated", *ID_COLS)
    return scored.withColumn("p_home_model", clamp(sigmoid(F.col("logit") / (temperature or 1.0)), PROB_LO, PROB_HI))


def score_points(run: Run, path: str) -> DataFrame:
    """Projected points of both sides of every game from saved ridge models.

    A projection that is no finite number gives way to the training mean of its side.
    """
    means = json.loads(run.spark.read.text(f"{path}/labels").first()[0])
    out = model_rows(run).withColumn("scaled", InputScaler.load(run.spark, f"{path}/scaler").vector())
    for side in ("home", "away"):
        out = LinearRegressionModel.load(f"{path}/{side}").setPredictionCol(f"_{side}").transform(out)
        value = F.col(f"_{side}")
        out = out.withColumn(f"pred_{side}_score", F.when(E.finite(value), value).otherwise(means[f"{side}_mean"] or 0.0))
    home, away = F.col("pred_home_score"), F.col("pred_away_score")
    return out.select("game_id", "season", "week", "split", "y_home", "home_score", "away_score", home, away,
                      (home - away).alias("pred_margin"), (home + away).alias("pred_total"))


def train_win_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the win classifier, and score every game with it."""
    run = Run(spark, folder, "train_win_classifier")
    scored = run.stage(score_wins(run, train_win_model(run)), "win_scores")
    E.classification_metrics(scored.where(F.col("split").isNotNull()), ["split"], "y_home", "p_home_model") \
        .write.mode("overwrite").parquet(f"{run.dir}/classification_metrics")
    return scored.select("game_id", "split", "logit", "p_home_model")


def train_score_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the ridge models of points, and project every game with them."""
    run = Run(spark, folder, "train_score_models")
    preds = run.stage(score_points(run, train_points_models(run)), "score_predictions")
    labelled = preds.where(F.col("y_home").isNotNull() & F.col("split").isNotNull())
    labelled = labelled.withColumn("actual_margin", F.col("home_score") - F.col("away_score"))
    E.regression_metrics(labelled, ["split"], {"home": ("pred_home_score", "home_score"),
                                               "away": ("pred_away_score", "away_score"),
                                               "margin": ("pred_margin", "actual_margin")}) \
        .write.mode("overwrite").parquet(f"{run.dir}/regression_metrics")
    return preds.select("game_id", "split", "pred_home_score", "pred_away_score", "pred_margin", "pred_total")
