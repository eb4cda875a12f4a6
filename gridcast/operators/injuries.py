"""Injury-report operators: schema conforming, unit mapping, team-week counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import strip_upper
from gridcast.operators.teams import canonicalize

# Position codes of each unit; anything else (or null) is OTHER.
UNIT_POSITIONS = {
    "QB": ["QB"],
    "OL": ["OL", "C", "G", "T", "OG", "OT", "OC"],
    "WR_TE": ["WR", "TE"],
    "RB": ["RB", "FB"],
    "DL": ["DL", "DE", "DT", "NT", "EDGE"],
    "LB": ["LB", "ILB", "OLB"],
    "DB": ["DB", "CB", "S", "SS", "FS"],
    "K_ST": ["K", "P", "LS", "ST"],
}
UNITS = [*UNIT_POSITIONS, "OTHER"]
COUNTING_STATUSES = ["OUT", "DOUBTFUL"]

# output column -> candidate input columns, first existing wins (chosen per schema)
INJURY_CANDIDATES = {
    "season": ["season", "year"],
    "week": ["week"],
    "team": ["team", "team_abbr", "club_code"],
    "position": ["position", "pos", "gsis_pos"],
    "status": ["status", "injury_status", "game_status", "report_status"],
}
INT_COLUMNS = {"season", "week"}


def conform_columns(df: DataFrame, candidates: dict[str, list[str]],
                    int_columns: set[str] = INT_COLUMNS, keep: list[str] | None = None) -> DataFrame:
    """Resolve each output column to the first existing candidate of this schema.

    The choice is made once from ``df.columns`` (not a per-row coalesce); an
    absent column becomes null; integer columns parse leniently.
    """
    present = set(df.columns)
    cols = []
    for out, cands in candidates.items():
        src = next((c for c in cands if c in present), None)
        e = F.col(src) if src else F.lit(None).cast("string")
        if out in int_columns:
            e = e.cast("string").try_cast("int") if src else F.lit(None).cast("int")
        cols.append(e.alias(out))
    for c in keep or []:
        cols.append(F.col(c) if c in present else F.lit(None).alias(c))
    return df.select(*cols)


def position_unit(pos) -> F.Column:
    p = strip_upper(pos)
    expr = None
    for unit, codes in UNIT_POSITIONS.items():
        cond = p.isin(*codes)
        expr = F.when(cond, unit) if expr is None else expr.when(cond, unit)
    return expr.otherwise("OTHER")


def is_counting(status) -> F.Column:
    return F.coalesce(strip_upper(status).isin(*COUNTING_STATUSES), F.lit(False))


def count_columns(status_col: str = "status", position_col: str = "position") -> list:
    counting = is_counting(status_col)
    unit = position_unit(position_col)
    aggs = [F.count_if(counting & (unit == u)).alias(f"out_doubtful_{u.lower()}") for u in UNITS]
    aggs.append(F.count_if(counting).alias("out_doubtful_total"))
    return aggs


def injury_counts(reports: DataFrame, teams: DataFrame, status_col: str = "report_status",
                  position_col: str = "position") -> DataFrame:
    """OUT/DOUBTFUL reports per (season, week, canonical team) by unit, plus a total.

    Identical report rows count once.  Every team-week present gets a row,
    with zeros when nothing counts; an empty input gives an empty table.
    """
    uniq = canonicalize(reports.distinct(), ["team"], teams)
    return (uniq.groupBy("season", "week", "team")
                .agg(*count_columns(status_col, position_col)))


def qb_out(starters: DataFrame, reports: DataFrame, teams: DataFrame,
           status_col: str = "report_status") -> DataFrame:
    """Quarterbacks reported OUT or DOUBTFUL per starter team-week (0 when none)."""
    uniq = canonicalize(reports.distinct(), ["team"], teams)
    qb = (uniq.where(is_counting(status_col) & (strip_upper("position") == "QB"))
              .groupBy("season", "week", "team")
              .agg(F.count(F.lit(1)).alias("qb_out_count")))
    out = starters.select("season", "week", "team").join(qb, ["season", "week", "team"], "left")
    cnt = F.coalesce(F.col("qb_out_count"), F.lit(0)).cast("long")
    return out.select("season", "week", "team", cnt.alias("qb_out_count"),
                      F.when(cnt > 0, 1).otherwise(0).alias("qb_is_out"))
