"""Operators on small hand-built frames, with values worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.functions.text import strip
from gridcast.operators import evaluate as E
from gridcast.operators import form as FM
from gridcast.operators import market as M
from gridcast.operators import modeling as ML
from gridcast.operators import panel
from gridcast.operators import plays as P
from gridcast.operators import quarterback as QB
from gridcast.operators import schedule as S
from gridcast.operators import team_week as TWK
from gridcast.operators.teams import canonicalize
from gridcast.plans.market_jobs import SAVED_BLEND, format_picks
from gridcast.sources.schemas import PLAYS, TEAMS

TEAMS_ROWS = [("LV", "Las Vegas Raiders", "L1", "PT", False, ["OAK"], 2020),
              ("LAR", "Los Angeles Rams", "L1", "PT", False, ["LA", "STL"], 2016),
              ("KC", "Kansas City Chiefs", "L1", "CT", False, [], None),
              ("DEN", "Denver Broncos", "L1", "MT", True, [], None)]


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame(TEAMS_ROWS, TEAMS)


def test_canonical_codes_trim_case_and_former_codes(spark, teams):
    df = spark.createDataFrame([(" oak ",), ("LA",), ("KC",), ("\tla ",), ("XYZ",), (None,)], "c string")
    out = [r.c for r in canonicalize(df, ["c"], teams).collect()]
    assert sorted(out, key=str) == sorted(["LV", "LAR", "KC", "LAR", "XYZ", None], key=str)


def test_labels_half_and_drop(spark):
    df = spark.createDataFrame([("a", 24.0, 17.0), ("b", 20.0, 20.0), ("c", None, None)],
                               "game_id string, home_score double, away_score double")
    half = {r.game_id: r.y_home for r in S.label_outcomes(df, "half").collect()}
    assert half == {"a": 1.0, "b": 0.5, "c": None}
    drop = {r.game_id: r.y_home for r in S.label_outcomes(df, "drop").collect()}
    assert drop == {"a": 1.0, "c": None}


def test_prime_time_parsed_per_row(spark):
    df = spark.createDataFrame([("a", "20:15"), ("b", "13:00"), ("c", None), ("d", "TBD"), ("e", " 21:00")],
                               "game_id string, gametime string").withColumn("home_rest", F.lit(None).cast("int")) \
        .withColumn("away_rest", F.lit(7)).withColumn("div_game", F.lit(None).cast("int"))
    got = {r.game_id: (r.is_prime, r.rest_diff, r.is_div) for r in S.game_context(df).collect()}
    assert got == {"a": (1, -7, 0), "b": (0, -7, 0), "c": (0, -7, 0), "d": (0, -7, 0), "e": (1, -7, 0)}


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame([(1, 40.0), (2, None), (3, 60.0)], "game_id int, temp double")
    got = {r.game_id: r.temp for r in S.median_fill(df, ["temp"]).collect()}
    assert got == {1: 40.0, 2: 50.0, 3: 60.0}


def test_weather_and_altitude_flags(spark, teams):
    df = spark.createDataFrame([("a", "Snow showers", "DEN"), ("b", "Sunny", "KC"), ("c", None, "XX")],
                               "game_id string, game_weather string, home_team string")
    got = {r.game_id: (r.precip, r.snow, r.altitude_flag) for r in S.weather_flags(df, teams).collect()}
    assert got == {"a": (1, 1, 1), "b": (0, 0, 0), "c": (0, 0, 0)}


def test_market_probability_moneyline_and_spread(spark):
    df = spark.createDataFrame([("a", -150.0, 130.0, None), ("b", None, None, -6.0), ("c", 0.0, 110.0, None)],
                               "game_id string, home_moneyline double, away_moneyline double, spread_line double")
    got = {r.game_id: r for r in S.market_probability(df).collect()}
    assert got["a"].imp_home == pytest.approx(0.6)
    assert got["a"].imp_away == pytest.approx(0.434783, abs=1e-6)
    assert got["a"].p_market == pytest.approx(0.579832, abs=1e-6)
    assert got["b"].p_market == pytest.approx(0.731059, abs=1e-6) and got["b"].source == "spread"
    assert got["c"].imp_home is None and got["c"].p_market is None


def test_shrink_formula(spark):
    df = spark.createDataFrame([(0.5, 10, 0.4), (0.5, 0, 0.4)], "r double, n int, p double")
    out = [r[0] for r in df.select(TWK.shrink(F.col("r"), F.col("n"), 100.0, F.col("p"))).collect()]
    assert out[0] == pytest.approx(0.409091, abs=1e-6) and out[1] is None


def _plays(spark, rows):
    """Plays with every declared column; rows give (play_id, game_seconds_remaining)."""
    base = {f.name: None for f in PLAYS.fields}
    data = []
    for pid, gsr in rows:
        r = dict(base, game_id="g1", play_id=pid, season=2020, week=1, posteam="KC", defteam="LV",
                 play_type="pass", game_seconds_remaining=gsr, wp=0.5)
        data.append(tuple(r[f.name] for f in PLAYS.fields))
    return spark.createDataFrame(data, PLAYS)


def test_play_clock_uses_previous_kept_play(spark):
    flags = P.play_flags(_plays(spark, [(1, 3600), (2, 3570), (3, 3580)]))
    got = [r.play_sec for r in flags.orderBy("play_id").collect()]
    assert got == [0.0, 30.0, 0.0]


def test_copies_and_the_play_clock_share_one_sort(spark, capsys):
    rows = [("g", 1, 100), ("g", 2, 90), ("g", 2, 90), ("g", None, 80), ("g", None, 80), ("h", 2, 70), (None, 2, 60), (None, 2, 60)]
    plays = spark.createDataFrame(rows, "game_id string, play_id long, game_seconds_remaining int")
    unique = P.unique_plays(plays)
    assert sorted(map(str, unique.collect())) == sorted(map(str, plays.distinct().collect()))

    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in PLAYS.fields if f.name not in plays.columns]
    P.play_flags(P.unique_plays(plays.select("*", *missing)), no_wp=False).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and plan.count("Exchange") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize("text", ["SEA", " sea\t", "\u00a0x\u2003", "a b", "", " ", "é ", "x", None])
def test_strip_trims_every_white_space(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strip("t")).first()[0] == (None if text is None else text.strip())


def test_lagged_means_and_minimum_counts(spark):
    df = spark.createDataFrame([(1, w, float(w)) for w in range(1, 7)], "team int, week int, x double")
    out = panel.lagged_form(df.withColumn("season", F.lit(2020)), ["team"], ["season", "week"], ["x"])
    rows = out.orderBy("week").collect()
    assert [r.x_l4 for r in rows] == [None, None, 1.5, 2.0, 2.5, 3.5]
    assert [r.x_l8 for r in rows] == [None, None, None, 2.0, 2.5, 3.0]
    assert [r.x for r in rows] == [None, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_slope_closes_gaps(spark):
    vals = [1.0, None, 2.0, None, 3.0, None]
    df = spark.createDataFrame([(1, 2020, i + 1, v) for i, v in enumerate(vals)],
                               "team int, season int, week int, x double")
    rows = panel.rolling_slope(df, ["team"], ["season", "week"], ["x"]).orderBy("week").collect()
    assert rows[-1].x_slope5 == pytest.approx(1.0)
    assert rows[3].x_slope5 is None  # only two earlier values


def test_win_rates_to_date(spark):
    df = spark.createDataFrame([("T", 2020, 1, 1), ("T", 2020, 2, 0), ("T", 2020, 3, 1), ("T", 2020, 4, None)],
                               "team string, season int, week int, win int")
    rows = FM.win_rates(df).orderBy("week").collect()
    got = [r.win_pct_to_date for r in rows]
    assert got[0] is None and got[1] == 1.0 and got[2] == 0.5 and got[3] == pytest.approx(2 / 3)


def test_rest_flags(spark, teams):
    days = [dt.date(2020, 9, 1), dt.date(2020, 9, 5), dt.date(2020, 9, 12), dt.date(2020, 9, 25)]
    games = spark.createDataFrame(
        [(f"g{i}", 2020, i + 1, "REG", d, "KC", "LV", 10.0, 3.0) for i, d in enumerate(days)],
        "game_id string, season int, week int, game_type string, gameday date, home_team string, "
        "away_team string, home_score double, away_score double")
    rows = FM.rest_travel(games, teams).where(F.col("team") == "KC").orderBy("week").collect()
    assert [r.short_week for r in rows] == [0, 1, 0, 0]
    assert [r.bye_prev for r in rows] == [0, 0, 0, 1]
    assert rows[0].rest_days is None


def test_starter_ties_go_to_lowest_id_and_changes(spark):
    stats = spark.createDataFrame(
        [(2020, 1, "KC", "B", "b", 10), (2020, 1, "KC", "A", "a", 10),
         (2020, 2, "KC", "A", "a", 12), (2020, 3, "KC", "C", "c", 9)],
        "season int, week int, team string, qb_id string, qb_name string, db bigint")
    starters = QB.qb_starter(stats)
    assert {r.week: r.qb_id for r in starters.collect()} == {1: "A", 2: "A", 3: "C"}
    changed = {r.week: r.qb_changed for r in QB.qb_changed(starters).collect()}
    assert changed == {1: 1, 2: 0, 3: 1}


def test_flatten_odds_last_non_null_per_field(spark):
    from gridcast.sources.schemas import ODDS_EVENTS

    def outcome(name, price, point):
        return (name, price, point)
    books = [
        ("b1", "B1", "2024-09-01T10:00:00Z", [
            ("h2h", "x", [outcome("Home Team", -150.0, None), outcome("Away Team", 130.0, None)]),
            ("spreads", "x", [outcome("Home Team", -110.0, -3.5), outcome("Away Team", -110.0, 3.5)])]),
        ("b2", "B2", "2024-09-01T11:00:00Z", [
            ("totals", "x", [outcome("Over", -110.0, 44.5), outcome("Under", -110.0, 44.5)])]),
    ]
    df = spark.createDataFrame(
        [("e1", "k", "2024-09-08T17:00:00Z", "Home-Team", "Away  Team.", dt.datetime(2024, 9, 1), books)],
        ODDS_EVENTS)
    r = M.flatten_odds(df).first()
    # made-up fixture: a hyphenated home name normalises to one word, so it never matches
    assert (r.home_key, r.away_key) == ("hometeam", "away team")
    assert r.away_ml == 130.0 and r.home_ml is None
    assert r.total == 44.5 and r.spread is None
    assert r.last_update == "2024-09-01T11:00:00Z" and r.commence_date == dt.date(2024, 9, 8)


def test_impute_scale_uses_filled_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    model = ML.fit_impute_scale(df, ["x"])
    assert model.means["x"] == pytest.approx(2.0)
    assert model.scales["x"] == pytest.approx(0.816497, abs=1e-6)
    allnull = ML.fit_impute_scale(spark.createDataFrame([(None,), (None,)], "x double"), ["x"])
    assert allnull.means["x"] == 0.0 and allnull.scales["x"] == 1.0


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1, 0.0, 0.4), (1, 1.0, 0.4), (1, 1.0, 0.9)], "g int, y double, p double")
    assert E.roc_auc(df, ["g"], "y", "p").first().auc == pytest.approx(0.75)
    one = spark.createDataFrame([(1, 1.0, 0.4)], "g int, y double, p double")
    assert E.roc_auc(one, ["g"], "y", "p").first().auc is None


def test_blend_golden_and_null_market(spark):
    params = {**SAVED_BLEND.as_row(), "platt_a": 1.0, "platt_b": 0.0}
    df = spark.createDataFrame([("a", 0.8253325, 0.68934044), ("b", 0.3, None)],
                               "game_id string, p_model double, p_mkt double")
    rows = {r.game_id: r for r in M.blend(df, params).collect()}
    assert rows["a"].p_market_cal == pytest.approx(0.68934044, abs=1e-9)
    assert rows["a"].p_meta == pytest.approx(0.86910445, abs=2e-8)
    assert rows["b"].edge is None and rows["b"].p_meta == 0.3 and rows["b"].p_final == 0.3
    assert M.overlay_filter(M.blend(df, params)).where(F.col("game_id") == "b").count() == 0


def test_picks_golden_row(spark):
    p = 0.8897941
    df = spark.createDataFrame([("g", 2025, 2, "H", "A", p, 20.0, 20.0 + 3.3 + 3 * (p - 0.5))],
                               "game_id string, season int, week int, home_team string, away_team string, "
                               "p double, h double, a double")
    r = format_picks(df, "p", "h", "a").first()
    assert r.winner_pred == "H" and r.confidence == pytest.approx(0.7795882, abs=1e-7)
    assert r.home_prob_pct == 89.0 and r.consistency_flag == "DISAGREE" and r.pred_margin == -3.3


def test_stratified_holdout_is_exact_and_stable(spark):
    rows = [(f"g{i}", float(i % 3 == 0)) for i in range(101)]
    df = spark.createDataFrame(rows, "game_id string, y double")
    a = ML.stratified_holdout(df, "y", "game_id", 0.3, seed=42)
    counts = {r.y: r.c for r in a.groupBy("y").agg(F.count_if("in_holdout").alias("c")).collect()}
    n1 = sum(1 for _, y in rows if y == 1.0)
    assert counts == {1.0: math.floor(0.3 * n1 + 0.5), 0.0: math.floor(0.3 * (101 - n1) + 0.5)}
    b = ML.stratified_holdout(df.repartition(7), "y", "game_id", 0.3, seed=42)
    def split_of(d):
        return sorted((r.game_id, r.in_holdout) for r in d.collect())
    assert split_of(a) == split_of(b)


def _newton_logistic(X, y, l2_mask):
    w = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) + l2_mask * w
        H = (X * (p * (1 - p))[:, None]).T @ X + np.diag(l2_mask)
        w -= np.linalg.solve(H, g)
    return w


def test_logistic_fits_match_newton(spark):
    rng = np.random.default_rng(3)
    z = rng.normal(size=300)
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.8 * z + 0.2)))).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(z, y)], "z double, y double")
    (a,), b = ML.fit_logistic(df, ["z"], "y", l2_total=1.0)
    want = _newton_logistic(np.c_[z, np.ones_like(z)], y, np.array([1.0, 0.0]))
    assert a == pytest.approx(want[0], abs=1e-6) and b == pytest.approx(want[1], abs=1e-6)
    t = ML.fit_temperature(df, "z", "y")
    beta = _newton_logistic(z[:, None], y, np.array([0.0]))[0]
    assert t["temperature"] == pytest.approx(1 / beta, abs=1e-6)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(200, 3))
    y = X @ np.array([1.0, -2.0, 0.5]) + 3 + rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)],
                               "a double, b double, c double, y double")
    coefs, b0 = ML.fit_ridge(df, ["a", "b", "c"], "y", 10.0)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 10.0 * np.eye(3), Xc.T @ yc)
    assert np.allclose(coefs, w, atol=1e-6)
    assert b0 == pytest.approx(y.mean() - X.mean(0) @ w, abs=1e-6)


def test_distributed_ordinal_matches_sort(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), f"t{int(v):05d}") for g, v in zip(rng.integers(0, 3, 500), rng.permutation(500))]
    df = spark.createDataFrame(rows, "g int, tok string").repartition(5)
    got = {(r.g, r.tok): r.idx for r in panel.ordinal(df, ["g"], ["tok"], "idx").collect()}
    for g in range(3):
        toks = sorted(t for gg, t in rows if gg == g)
        assert [got[(g, t)] for t in toks] == list(range(1, len(toks) + 1))


def test_keep_last_ignores_input_order(spark):
    rows = [("g1", dt.datetime(2020, 1, 1), 1), ("g1", dt.datetime(2020, 1, 3), 3),
            ("g1", dt.datetime(2020, 1, 2), 2), ("g2", dt.datetime(2020, 1, 1), 9),
            ("g2", dt.datetime(2020, 1, 1), 9)]
    df = spark.createDataFrame(rows, "game_id string, updated_at timestamp, v int")
    for d in (df, df.repartition(3), df.orderBy(F.rand(7))):
        assert {r.game_id: r.v for r in S.keep_last(d).collect()} == {"g1": 3, "g2": 9}


def test_season_filter_reaches_the_scan(spark, odd):
    import contextlib
    import io
    from gridcast.sources import tables
    df = tables.plays(spark, odd, seasons=[2019, 2020])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "PushedFilters" in buf.getvalue() and "season" in buf.getvalue().split("PushedFilters", 1)[1][:200]
    assert {r.season for r in df.select("season").distinct().collect()} <= {2019, 2020}
