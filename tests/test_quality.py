"""Quarantine: offending rows leave the clean tables, and no row is lost."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from gridcast.operators.teams import canonical_teams
from gridcast.plans import quality
from gridcast.plans.run import Run


def test_offending_rows_leave_the_clean_tables(spark, odd):
    run = Run(spark, odd, "split-rows")
    f = run.feeds
    found = run.stage(quality.violations(f, f.teams), "violations")
    codes = canonical_teams(f.schedules, f.plays_raw, f.injuries, f.teams)
    parts = {name: run.stage(rows, name) for name, rows in quality.split_rows(f, found, codes).items()}
    for name, source in (("schedules", f.schedules), ("plays", f.plays_raw), ("injuries", f.injuries)):
        assert parts[name].count() == source.count()
    clean = {name: rows.where(F.col("status") == "clean").drop("status") for name, rows in parts.items()}
    assert all(rows.count() > 0 for rows in clean.values())
    left = quality.violations(SimpleNamespace(schedules=clean["schedules"], plays_raw=clean["plays"],
                                              injuries=clean["injuries"]), f.teams)
    names = {r.check_name for r in left.select("check_name").distinct().collect()}
    assert not names & {"schedule_versions", "repeated_play", "unknown_team"}
    offenders = found.where(F.col("check_name").isin("orphan_play", "score_mismatch", "played_without_plays"))
    assert clean["schedules"].join(offenders, F.col("game_id") == F.col("entity")).count() == 0
    orphans = found.where(F.col("check_name") == "orphan_play")
    assert clean["plays"].join(orphans, F.col("game_id") == F.col("entity")).count() == 0
