"""Plan shape: built-in expressions only, and play-level work partitioned by key."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from gridcast.plans import games, predictions, team_features
from gridcast.plans.run import Run


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_play_jobs_use_no_python_and_no_single_partition(spark, odd):
    for job in (team_features.team_week_stats, team_features.play_indicators, games.final_scores):
        plan = _plan(job(spark, odd))
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        # the only single-partition exchanges allowed merge one-row partial aggregates
        for inputs in re.findall(r"Input \[(\d+)\]: \[([^\]]*)\]\nArguments: SinglePartition", plan):
            assert int(inputs[0]) <= 2 and all(c.strip().startswith(("count", "sum"))
                                               for c in inputs[1].split(","))


def test_scan_prunes_columns(spark, odd):
    plan = _plan(games.final_scores(spark, odd))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("play_desc" not in line for line in read)


def test_a_table_that_two_threads_want_is_written_once(spark, odd):
    run, built = Run(spark, odd, "together"), []

    def build():
        built.append("numbers")
        return spark.range(10)
    found = run.together(*[lambda: run.stage(build, "numbers")] * 2)
    assert built == ["numbers"] and [df.count() for df in found] == [10, 10]


def test_games_are_scored_once_for_predictions_and_blend(spark, odd, monkeypatch):
    class Fitted(Exception):
        pass

    def fit(rows):
        raise Fitted
    run, scored = Run(spark, odd, "scores"), []

    def score(run, path):
        scored.append(path)
        return games.games_base(run).select("game_id", "season", "y_home", F.lit(0.0).alias("logit"), F.lit(0.5).alias("p_home_model"))

    def project(run, path):
        return games.games_base(run).select("game_id", F.lit(21.0).alias("pred_home_score"), F.lit(20.0).alias("pred_away_score"))
    for name, stub in {"saved": lambda run, kind: kind, "score_wins": score, "score_points": project, "fit_blend": fit}.items():
        monkeypatch.setattr(predictions, name, stub)
    assert predictions.scored_games(run).count() > 0
    with pytest.raises(Fitted):
        predictions.train_blend(run)
    assert scored == ["win"]
