"""Every fully determined job equals its DuckDB reference SQL on whole tables."""

import duckdb
import pytest

from compare import assert_same_rows
from gridcast.plans import features, games, landing, market_jobs, quality, team_features
from gridcast.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "keep_last": games.keep_last,
    "canonical_teams": games.canonical_teams,
    "label_outcomes": games.label_outcomes,
    "game_context": games.game_context,
    "median_fill": games.median_fill,
    "one_hot_roof_surface": games.one_hot_roof_surface,
    "weather_flags": games.weather_flags,
    "travel_flags": games.travel_flags,
    "games_to_teams": games.games_to_teams,
    "market_probability": games.market_probability,
    "final_scores": games.final_scores,
    "attach_scores": games.attach_scores,
    "complete_rows_by_season": games.complete_rows_by_season,
    "label_distribution": games.label_distribution,
    "build_vocab": games.build_vocab,
    "games_core": games.games_core,
    "time_split": games.time_split,
    "play_indicators": team_features.play_indicators,
    "play_clock": team_features.play_clock,
    "situational_flags": team_features.situational_flags,
    "team_week_stats": team_features.team_week_stats,
    "epa_volatility": team_features.epa_volatility,
    "special_teams": team_features.special_teams,
    "kicker_range": team_features.kicker_range,
    "team_week_compact": team_features.team_week_compact,
    "offence_defence_join": team_features.offence_defence_join,
    "injury_counts": team_features.injury_counts,
    "qb_week_stats": team_features.qb_week_stats,
    "qb_starter": team_features.qb_starter,
    "qb_changed": team_features.qb_changed,
    "qb_out": team_features.qb_out,
    "win_rates": team_features.win_rates,
    "rest_travel": team_features.rest_travel,
    "lagged_form": team_features.lagged_form,
    "rolling_slope": team_features.rolling_slope,
    "conform_schema": team_features.conform_schema,
    "shrink_rates": team_features.shrink_rates,
    "league_relative": team_features.league_relative,
    "flatten_odds": market_jobs.flatten_odds,
    "match_odds": market_jobs.match_odds,
    "attach_market": market_jobs.attach_market,
    "roc_auc": market_jobs.roc_auc,
    "classification_metrics": market_jobs.classification_metrics,
    "regression_metrics": market_jobs.regression_metrics,
    "reliability_table": market_jobs.reliability_table,
    "skill_vs_market": market_jobs.skill_vs_market,
    "market_baseline_metrics": market_jobs.market_baseline_metrics,
    "probability_summary": market_jobs.probability_summary,
    "blend_probabilities": market_jobs.blend_probabilities,
    "overlays": market_jobs.overlays,
    "score_games": market_jobs.score_games,
    "consistency_flag": market_jobs.consistency_flag,
    "picks": market_jobs.picks,
    "tune_shrink": market_jobs.tune_shrink,
    "orient_market": market_jobs.orient_market,
    "early_season_fill": team_features.early_season_fill,
    "qb_form": team_features.qb_form,
    "encode_ids": games.encode_ids,
    "backfill_identity": features.backfill_identity,
    "coverage_report": features.coverage_report,
    "join_home_away": features.join_home_away,
    "impute_scale": market_jobs.impute_scale,
    "ingest_schedules": landing.ingest_schedules,
    "ingest_injuries": landing.ingest_injuries,
    "ingest_plays": landing.ingest_plays,
    "check_contracts": quality.check_contracts,
    "pass_mismatch": features.pass_mismatch,
    "upset_propensity": features.upset_propensity,
    "team_week_features_compact": team_features.team_week_features_compact,
    "qb_form_and_flags": team_features.qb_form_and_flags,
}

FEEDS = ["teams", "schedules", "plays", "injuries", "odds_events"]


def reference(folder: str, name: str):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(REFERENCE_SQL[name]).fetchdf()


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd).toPandas(), reference(odd, name))


@pytest.mark.parametrize("name", ["games_core", "team_week_stats", "lagged_form", "flatten_odds",
                                  "match_odds", "qb_starter", "injury_counts", "rest_travel",
                                  "win_rates", "picks", "overlays"])
def test_matches_reference_at_sf001(spark, sf01, name):
    assert_same_rows(JOBS[name](spark, sf01).toPandas(), reference(sf01, name))


def test_ordered_outputs_keep_their_order(spark, odd):
    got = [r["game_id"] for r in market_jobs.picks(spark, odd).collect()]
    want = list(reference(odd, "picks")["game_id"])
    assert got == want


def test_pass_mismatch_is_home_form_minus_away_defence(spark, odd):
    pm = features.pass_mismatch(spark, odd).toPandas().dropna()
    assert len(pm) > 0
    assert ((pm.home_l8 - pm.away_def_l8 - pm.pass_mismatch).abs() < 1e-12).all()
