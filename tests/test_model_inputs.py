"""Array inputs, saved vocabularies, listed passers, fold temperatures and settled bets on small made-up rows."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pytest
from gridcast.operators import quarterback as QB
from gridcast.operators import vocab as V
from gridcast.operators.panel import row_means
from gridcast.plans import team_features as T
from gridcast.plans.predictions import settle_bets
from gridcast.plans.run import Run


def test_vocabularies_grow_at_the_end(spark):
    schema = "game_id string, home_team string, away_team string, home_qb_id string, away_qb_id string, home_coach string, away_coach string"
    first = spark.createDataFrame([("g", "B", "D", "q", None, "c", "c")], schema)
    later = spark.createDataFrame([("g", "A", "D", "q", "p", "c", "b"), ("h", "C", "B", None, None, None, None)], schema)
    old = V.build_vocab(first)
    new = {(r.vocab, r.token): r.idx for r in V.extend_vocab(old, later).collect()}
    assert {(r.vocab, r.token): r.idx for r in old.collect()}.items() <= new.items()
    assert (new["team", "A"], new["team", "C"], new["qb", "p"], new["coach", "b"]) == (4, 5, 3, 3)


def test_listed_passers_keep_their_form(spark):
    rng = random.Random(4)
    games = [(f"g{season}{week}{i}", season, week, a, b, rng.choice(["q1", "q2", "q3", None]), rng.choice(["q1", "q4", None]))
             for season in (2020, 2021) for week in range(1, 7) for i, (a, b) in enumerate([("A", "B"), ("C", "D")])]
    stats = [(season, week, team, qb, "n", *[rng.choice([None, rng.random()]) for _ in QB.QB_RATES])
             for season in (2020, 2021) for week in range(1, 7) for team, qb in (("A", "q1"), ("B", "q1"), ("C", "q2"), ("D", "q4"))
             if rng.random() < 0.8]
    starters = QB.listed_starters(spark.createDataFrame(
        games, "game_id string, season int, week int, home_team string, away_team string, home_qb_id string, away_qb_id string"))
    rates = ", ".join(f"{r} double" for r in QB.QB_RATES)
    found = QB.listed_form(spark.createDataFrame(stats, f"season int, week int, team string, qb_id string, qb_name string, {rates}"), starters)
    found = {(r.game_id, r.side): r for r in found.collect()}
    assert len(found) == 2 * len(games)
    listed = {}
    for game, season, week, home, away, home_qb, away_qb in games:
        for side, team, qb in (("home", home, home_qb), ("away", away, away_qb)):
            last = next((q for t, q in reversed(listed.get(team, [])) if q), None)
            row, own = found[game, side], qb or last
            assert row.qb_id == own and row.qb_changed == (None if own is None else int(own != last))
            past = sorted(x for x in stats if x[3] == own and x[:2] < (season, week)) if own else []
            for place, rate in enumerate(QB.QB_RATES, 5):
                for span, least in ((4, 2), (8, 3)):
                    values = [x[place] for x in sorted(past, key=lambda x: x[:3])[-span:] if x[place] is not None]
                    want = sum(values) / len(values) if len(values) >= least else None
                    assert row[f"qb_{rate}_l{span}"] == (None if want is None else pytest.approx(want))
            listed.setdefault(team, []).append((team, qb))


def test_form_arrays_equal_the_columns(spark, odd):
    run = Run(spark, odd, "form_arrays")
    arrays = {(r.season, r.week, r.team): r.form for r in T.form_arrays(run, T.FORM_COLUMNS).collect()}
    wide = T.team_week_features_frame(run).collect()
    assert len(arrays) == len(wide)
    names = [f"{c}_{m}" for c in T.FORM_COLUMNS for m in T.FORM_MEASURES]
    for row in wide:
        for name, value in zip(names, arrays[row.season, row.week, row.team]):
            assert (row[name] is None) == (value is None) and (value is None or math.isclose(value, row[name], abs_tol=1e-12))


def test_bets_settle_at_their_price(spark):
    games = spark.createDataFrame([("a", 2024, 1, 0.1, 1.0), ("b", 2024, 1, -0.1, 1.0), ("c", 2024, 2, -0.06, 0.0), ("d", 2024, 2, 0.1, 1.0),
                                   ("e", 2024, 2, 0.1, 1.0)], "game_id string, season int, week int, edge double, y_home double")
    lines = spark.createDataFrame([("a", -200.0, 170.0), ("b", -200.0, 170.0), ("c", 110.0, 150.0), ("d", 0.0, 120.0), ("e", None, 120.0)],
                                  "game_id string, home_moneyline double, away_moneyline double")
    found = {r.game_id: (r.side, r.moneyline, r.won, r.profit) for r in settle_bets(games, lines).collect()}
    assert found == {"a": ("home", -200.0, 1, 0.5), "b": ("away", 170.0, 0, -1.0), "c": ("away", 150.0, 1, 1.5)}


def test_row_means_by_place(spark):
    rows = [(0, []), (1, [1.0, None]), (2, [100.0, 4.0, 1.0, None, 2.0, 8.0]), (3, None)]
    df = spark.createDataFrame(rows, "id int, x array<double>").coalesce(1)
    found = dict(df.select("id", row_means(2, {1: 1, 2: 2})("x").alias("m")).collect())
    assert found == {0: [None] * 4, 1: [1.0, None, None, None], 2: [2.0, 8.0, 1.5, None], 3: [None] * 4}


def test_form_keeps_one_row_for_a_team_week(spark):
    """Statistics roll side by side in their array; as rows of their own they took most of the time."""
    teams = spark.createDataFrame([("A", "L", "ET", False, "a"), ("B", "L", "ET", False, "b")],
                                  "team_abbr string, league string, time_zone string, high_altitude boolean, team_name string")
    games = spark.createDataFrame([], "season int, week int, home_team string, away_team string")
    weeks = spark.createDataFrame([(2020, w, "A", float(w), None if w == 2 else 1.0) for w in range(1, 6)]
                                  + [(2020, 3, "B", 9.0, 9.0)], "season int, week int, team string, x double, y double")
    staged = {}

    class Weeks:
        feeds = SimpleNamespace(teams=teams, games_all=games)

        def stage(self, df, name):
            staged[name] = weeks if name == "team_week_stats_full" else df
            return staged[name]

    rows = T.form_arrays(Weeks(), ["x", "y"]).collect()
    found = {r["week"]: r["form"] for r in rows if r["team"] == "A"}
    assert [r["form"] for r in rows if r["team"] == "B"] == [[1.5, 1.5, 0.0, 1.0, 1.0, 0.0]]
    assert found[1] == [None, None, 0.0, None, None, 0.0]
    assert found[2] == [1.0, 1.0, 0.0, 1.0, 1.0, 0.0]  # the league's mean so far
    assert found[5] == [2.5, 2.5, 0.0, 1.0, 1.0, 0.0]
    assert staged["rolled_2"].count() == weeks.count()
