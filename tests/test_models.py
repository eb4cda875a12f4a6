"""Training, saved models, weekly predictions and backtests on the feeds of a small folder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.plans import games, models, predictions


@pytest.fixture(scope="module")
def trained(spark, sf01):
    """Outputs of both training jobs, and of scoring with what they saved."""
    wins, points = models.train_win_classifier(spark, sf01), models.train_score_models(spark, sf01)
    return [x.toPandas().set_index("game_id").sort_index() for x in (wins, points, predictions.score_saved_models(spark, sf01))]


def test_saved_models_score_as_trained(spark, sf01, trained):
    wins, points, scored = trained
    assert list(scored.index) == list(wins.index) == list(points.index)
    assert np.allclose(scored[["logit", "p_home_model"]], wins[["logit", "p_home_model"]], rtol=0, atol=1e-12)
    assert np.allclose(scored[["pred_home_score", "pred_away_score"]], points[["pred_home_score", "pred_away_score"]], rtol=0, atol=1e-9)
    assert wins.p_home_model.between(0.02, 0.98).all()


def test_a_gain_within_its_error_is_chance(spark):
    games = spark.createDataFrame([(1.0, 0.0, 0.5), (0.0, 0.0, -0.4), (1.0, 0.0, 0.6), (0.0, 0.0, 3.0)], "y_home double, plain double, other double")
    plain, other = F.col("plain"), F.col("other")
    assert models.clearly_better(games.where("other < 1"), plain, other)
    assert not models.clearly_better(games, plain, other)
    assert not models.clearly_better(games.where("other = 0.6"), plain, other)


def test_models_beat_constants_on_the_test_season(spark, sf01, trained):
    wins, points, _ = trained
    core = games.games_core(spark, sf01).toPandas().set_index("game_id").sort_index()
    train, test = (core.y_home.notna() & (wins.split == s) for s in ("train", "test"))
    won, rate = core.y_home[test], core.y_home[train].mean()

    def loss(p):
        return -np.mean(won * np.log(p) + (1 - won) * np.log(1 - p))

    assert loss(wins.p_home_model[test]) < loss(rate)
    assert (points.pred_margin - core.margin)[test].abs().mean() <= (core.margin[train].mean() - core.margin)[test].abs().mean()
