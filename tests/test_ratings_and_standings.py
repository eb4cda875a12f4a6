"""Adjusted ratings, win probability of plays, season outlook and input coverage."""

from itertools import product

import numpy as np
import pytest

from gridcast.operators.ratings import weekly_ratings
from gridcast.operators.standings import outlook
from gridcast.plans import games, models, play_state


def test_ratings_equal_the_normal_equations(spark):
    rng = np.random.default_rng(3)
    teams = ["AAA", "BBB", "CCC", "DDD", "EEE"]
    rows = []
    for week in (1, 2, 3):
        for _ in range(300):
            one, other = rng.choice(5, 2, replace=False)
            rows.append(("L", 2024, week, teams[one], teams[other], float(rng.normal(one / 5))))
    odd = [("L", 2024, 1, None, "AAA", 9.0), ("L", 2024, 1, "AAA", None, 9.0), ("L", 2024, 1, "AAA", "BBB", None)]
    plays = spark.createDataFrame(rows + odd, "league string, season int, week int, posteam string, defteam string, epa double")
    weeks = spark.createDataFrame([("L", 2024, w) for w in (1, 2, 4)] + [("M", 2024, 1)], "league string, season int, week int")
    got = weekly_ratings(plays, weeks).toPandas()
    assert set(got.week) == {2, 4}
    for week, found in got.groupby("week"):
        used = [r for r in rows if r[2] < week]
        inputs = np.zeros((len(used), 10))
        for i, row in enumerate(used):
            inputs[i, teams.index(row[3])] = inputs[i, 5 + teams.index(row[4])] = 1
        epa = np.array([r[5] for r in used])
        best = np.linalg.solve(inputs.T @ inputs + 200 * np.eye(10), inputs.T @ (epa - epa.mean()))
        found = found.set_index("team").loc[teams]
        assert np.allclose(np.concatenate([found["off"], found["def"]]), best, rtol=0, atol=1e-8)


def test_outlook_equals_all_endings_of_a_small_league(spark):
    played = [("g1", "A", "B", 1.0), ("g2", "C", "D", 0.0), ("g3", "A", "C", 1.0)]
    still = [("g4", "B", "C", 0.7), ("g5", "D", "A", 0.4), ("g6", "B", "D", 0.55)]
    rows = [(g, "L", h, a, y, 0.5) for g, h, a, y in played] + [(g, "L", h, a, None, p) for g, h, a, p in still]
    rows.append(("h1", "M", "X", "Y", 0.0, 0.9))
    got = outlook(spark.createDataFrame(rows, "game_id string, league string, home_team string, away_team string, "
                                              "y_home double, p_home_model double")).toPandas().set_index("team")
    wins = {t: sum(y == (t == h) for _, h, a, y in played if t in (h, a)) for t in "ABCD"}
    share = dict.fromkeys("ABCD", 0.0)
    for ending in product([1, 0], repeat=3):
        final, chance = dict(wins), 1.0
        for (_, home, away, p), y in zip(still, ending):
            final[home if y else away] += 1
            chance *= p if y else 1 - p
        top = [t for t in final if final[t] == max(final.values())]
        for team in top:
            share[team] += chance / len(top)
    assert got.wins[list("ABCD")].to_dict() == wins
    assert got.games_left[list("ABCD")].tolist() == [1, 2, 1, 2]
    assert got.expected_wins["B"] == pytest.approx(wins["B"] + 0.7 + 0.55)
    assert np.allclose(got.best_record_share[list("ABCD")], [share[t] for t in "ABCD"], atol=0.02)
    assert got.loc["Y", ["wins", "losses", "games_left", "expected_wins", "best_record_share"]].tolist() == [1, 0, 0, 1, 1]
    assert got.best_record_share["X"] == 0


def test_missing_inputs_are_counted_by_split(spark):
    rows = spark.createDataFrame([("train", 1.0, [1.0, None], [None, None]), ("train", None, [2.0, 3.0], [None, 1.0]),
                                  (None, None, [None, 1.0], [1.0, 1.0])],
                                 "split string, y_home double, home array<double>, away array<double>")
    got = {(r.split, r.side, r.feature): tuple(r)[3:] for r in models.missing_by_split(rows, ["a", "b"]).collect()}
    assert len(got) == 8
    assert got["train", "home", "a"] == (2, 1, 0, 0.0) and got["train", "home", "b"] == (2, 1, 1, 0.5)
    assert got["train", "away", "a"] == (2, 1, 2, 1.0) and got[None, "home", "a"] == (1, 1, 1, 1.0)


def test_play_estimates_beat_the_constant_share(spark, sf01):
    plays = play_state.fill_win_probability(spark, sf01).toPandas()
    assert plays.wp_estimate.between(0, 1).all() and plays.wp.notna().all()
    assert (plays.wp == plays.wp_estimate)[plays.source == "estimate"].all()
    core = games.games_core(spark, sf01).toPandas()
    rows = plays.merge(core[core.y_home.notna()][["game_id", "home_team", "y_home"]], on="game_id")
    won = np.where(rows.posteam == rows.home_team, rows.y_home, 1 - rows.y_home)

    def loss(y, p):
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    test = rows.season == 2024
    assert loss(won[test], rows.wp_estimate[test].to_numpy()) < loss(won[test], won[rows.season <= 2022].mean()) - 0.05
