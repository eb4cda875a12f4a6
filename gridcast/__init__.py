"""gridcast: head-to-head game forecasting as Spark DataFrame jobs.

Play-by-play logs, schedules, injury reports and bookmaker odds become
point-in-time team and passer features, one row per matchup, MLlib win and
score models, market blends, ranked picks and walk-forward backtests.
"""
