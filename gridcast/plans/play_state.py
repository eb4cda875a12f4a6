"""Jobs that rate teams play by play: adjusted ratings and win probability from the game state."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import clamp
from gridcast.operators import evaluate as E
from gridcast.operators.plays import is_scrimmage
from gridcast.operators.ratings import game_ratings, weekly_ratings
from gridcast.plans.games import build_games_core, split_of
from gridcast.plans.run import Run
from gridcast.plans.store import ModelStore

# No play decides a game for certain.
ESTIMATE_BOUNDS = 0.001, 0.999


def scrimmage_plays(run: Run) -> DataFrame:
    return run.feeds.plays_where(F.col("play_type").isin("pass", "run") & is_scrimmage())


def power_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Offence and defence of both sides of a game in EPA per play, adjusted for earlier opponents."""
    run = Run(spark, folder, "power_ratings")
    core, _ = build_games_core(run, check=False)
    return game_ratings(core, run.stage(weekly_ratings(scrimmage_plays(run), core), "weekly_ratings"))


def state_features() -> dict[str, Column]:
    """What is known before the snap, from the view of the side with the ball; nulls take a middle value."""
    lead = F.coalesce(clamp(F.col("score_differential"), -40.0, 40.0), F.lit(0.0))
    left = F.coalesce(clamp(F.col("game_seconds_remaining") / 3600.0, 0.0, 1.0), F.lit(0.5))
    down = {f"down_{d}": F.when(F.col("down") == d, 1.0).otherwise(0.0) for d in (1, 2, 3, 4)}
    return {"lead": lead, "left": left, "late_lead": lead / F.sqrt(left + 0.02), "at_home": F.col("at_home"),
            "at_home_left": F.col("at_home") * left, **down,
            "to_go": F.coalesce(clamp(F.col("ydstogo") / 10.0, 0.0, 3.0), F.lit(1.0)),
            "field": F.coalesce(clamp(F.col("yardline_100") / 100.0, 0.0, 1.0), F.lit(0.5))}


def state_rows(run: Run) -> DataFrame:
    """Scrimmage plays with their state features, and whether the side with the ball won its game."""
    core, _ = build_games_core(run, check=False)
    games = (run.feeds.games_all.select("game_id", "home_team", "away_team")
             .join(core.select("game_id", "y_home"), "game_id", "left"))
    plays = scrimmage_plays(run).where("posteam is not null").join(games, "game_id", "left")
    home, away = F.col("posteam") == F.col("home_team"), F.col("posteam") == F.col("away_team")
    plays = plays.withColumn("at_home", F.when(home, 1.0).when(away, -1.0).otherwise(0.0))
    won = F.when(home, F.col("y_home")).when(away, 1 - F.col("y_home"))
    return plays.select("game_id", "play_id", "season", "week", "posteam", F.col("wp").alias("feed_wp"),
                        split_of().alias("split"), won.alias("won"), *[c.alias(n) for n, c in state_features().items()])


def train_state_model(run: Run, rows: DataFrame) -> str | None:
    """Fit the win probability of a play on the training seasons, save it and return where.

    None without a labelled play.
    """
    known = rows.where("split = 'train' and won is not null")
    if known.isEmpty():
        return None
    steps = [VectorAssembler(inputCols=list(state_features()), outputCol="features"),
             LogisticRegression(labelCol="won", regParam=1e-4, maxIter=50)]
    model = Pipeline(stages=steps).fit(known)
    return ModelStore(run.spark, run.folder).save("play_state", lambda path: model.write().save(f"{path}/pipeline"))


def fill_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The win probability of every scrimmage play, estimated where the feed has none.

    The estimate reads only the game state before the snap. Without a labelled play to learn from it
    is one half. Log loss by split is written beside the plays.
    """
    run = Run(spark, folder, "fill_win_probability")
    rows = run.stage(state_rows(run), "play_states")
    path = train_state_model(run, rows)
    if path is None:
        scored = rows.withColumn("wp_estimate", F.lit(0.5))
    else:
        scored = PipelineModel.load(f"{path}/pipeline").transform(rows)
        scored = scored.withColumn("wp_estimate", clamp(vector_to_array("probability")[1], *ESTIMATE_BOUNDS))
    out = run.stage(scored.select(
        "game_id", "play_id", "season", "week", "posteam", "wp_estimate", F.coalesce("feed_wp", "wp_estimate").alias("wp"),
        F.when(F.col("feed_wp").isNull(), "estimate").otherwise("feed").alias("source"), "split", "won"), "win_probability")
    E.classification_metrics(out.where("split is not null"), ["split"], "won", "wp_estimate") \
        .write.mode("overwrite").parquet(f"{run.dir}/classification_metrics")
    return out.drop("split", "won")
