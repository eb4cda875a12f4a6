"""Bookmaker odds: flattening, fixture matching, line backfill, calibration and blending."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import clamp
from gridcast.functions.probability import american_to_prob, logit, sigmoid
from gridcast.functions.text import normalise_name
from gridcast.operators.panel import keep_last_by
from gridcast.operators.teams import team_lookup

LINE_FIELDS = {"spread_line": "spread", "total_line": "total",
               "home_moneyline": "home_ml", "away_moneyline": "away_ml"}
MATCH_WINDOW_DAYS = 2


def last_non_null(arr: Column) -> Column:
    """Last non-null element of an array (null when there is none)."""
    return F.try_element_at(F.filter(arr, lambda v: v.isNotNull()), F.lit(-1))


def _market_value(m: Column, key: str, pick) -> Column:
    return F.when(m["key"] == key, pick(m))


def _named_outcome(field: str, name_key: Column):
    def pick(m: Column) -> Column:
        return last_non_null(F.transform(
            m["outcomes"], lambda o: F.when(normalise_name(o["name"]) == name_key, o[field])))
    return pick


def _first_point(m: Column) -> Column:
    return F.try_element_at(m["outcomes"], F.lit(1))["point"]


def _document_value(key: str, pick) -> Column:
    """Last non-null value over bookmakers, then markets, in document order.

    Taking the last non-null per bookmaker and then the last non-null across
    bookmakers is the same as the last non-null of the flattened walk.
    """
    per_book = F.transform(
        F.col("bookmakers"),
        lambda b: last_non_null(F.transform(b["markets"], lambda m: _market_value(m, key, pick))))
    return last_non_null(per_book)


def flatten_fixtures(odds: DataFrame) -> DataFrame:
    """One flat quote row per pull: name keys, moneylines, home spread, total.

    Runs per row with higher-order functions (no explode, no shuffle), so it
    shrinks each nested document before anything is shuffled.
    """
    hk, ak = normalise_name("home_team"), normalise_name("away_team")
    return odds.select(
        "event_id", "pulled_at", "commence_time",
        hk.alias("home_key"), ak.alias("away_key"),
        F.col("commence_time").substr(1, 10).try_cast("date").alias("commence_date"),
        _document_value("h2h", _named_outcome("price", hk)).alias("home_ml"),
        _document_value("h2h", _named_outcome("price", ak)).alias("away_ml"),
        _document_value("spreads", _named_outcome("point", hk)).alias("spread"),
        _document_value("totals", _first_point).alias("total"),
        F.array_max(F.transform("bookmakers", lambda b: b["last_update"])).alias("last_update"))


FIXTURE_COLUMNS = ["event_id", "home_key", "away_key", "commence_time", "commence_date",
                   "home_ml", "away_ml", "spread", "total", "last_update"]


def flatten_odds(odds: DataFrame) -> DataFrame:
    """Latest pull per fixture, flattened (grouped max_by after a narrow flatten)."""
    flat = flatten_fixtures(odds)
    return keep_last_by(flat, ["event_id"], ["pulled_at"]).select(*FIXTURE_COLUMNS)


def match_odds(games: DataFrame, fixtures: DataFrame, teams: DataFrame,
               window_days: int = MATCH_WINDOW_DAYS) -> DataFrame:
    """Each dated game's best fixture: same name keys, kick-off within the window.

    The date window is turned into an equi-join: every game is expanded to its
    2w+1 candidate dates and joined on (home_key, away_key, date), so a fixture
    only meets the games whose dates it fits and no pair is compared twice.
    """
    names = team_lookup(teams).select("team_abbr", "name_key")
    g = (games.where(F.col("gameday").isNotNull())
              .join(names.select(F.col("team_abbr").alias("home_team"),
                                 F.col("name_key").alias("home_key")), "home_team", "left")
              .join(names.select(F.col("team_abbr").alias("away_team"),
                                 F.col("name_key").alias("away_key")), "away_team", "left")
              .select("game_id", "gameday", "home_key", "away_key",
                      F.explode(F.sequence(F.date_sub("gameday", window_days),
                                           F.date_add("gameday", window_days)))
                      .alias("commence_date")))
    cand = g.join(fixtures, ["home_key", "away_key", "commence_date"])
    cand = cand.withColumn("day_gap", F.abs(F.datediff("commence_date", "gameday")).cast("int"))
    w = Window.partitionBy("game_id").orderBy(
        F.col("day_gap").asc(), F.col("last_update").desc_nulls_last(), F.col("event_id").asc())
    best = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select("game_id", "event_id", "day_gap", "home_ml", "away_ml", "spread", "total")


def attach_market(games: DataFrame, matched: DataFrame) -> DataFrame:
    """Fill null schedule lines from the matched fixture; schedule values win."""
    m = matched.select("game_id", *[F.col(v).alias(f"_m_{v}") for v in LINE_FIELDS.values()])
    out = games.join(m, "game_id", "left")
    filled_any = None
    present_any = None
    for line, fx in LINE_FIELDS.items():
        filled = F.col(line).isNull() & F.col(f"_m_{fx}").isNotNull()
        filled_any = filled if filled_any is None else filled_any | filled
        present = F.coalesce(F.col(line), F.col(f"_m_{fx}")).isNotNull()
        present_any = present if present_any is None else present_any | present
    src = F.when(filled_any, "odds").when(present_any, "schedule")
    out = out.withColumn("line_source", src)
    for line, fx in LINE_FIELDS.items():
        out = out.withColumn(line, F.coalesce(F.col(line), F.col(f"_m_{fx}")))
    return out.drop(*[f"_m_{fx}" for fx in LINE_FIELDS.values()])


@dataclass(frozen=True)
class BlendParams:
    """Fitted constants that turn model and market probabilities into one."""
    mkt_flip: bool = False
    platt_a: float = 1.0
    platt_b: float = 0.0
    cap_model: float = 4.0
    cap_market: float = 4.0
    mean_model: float = 0.0
    mean_market: float = 0.0
    scale_model: float = 1.0
    scale_market: float = 1.0
    coef_model: float | None = None
    coef_market: float | None = None
    intercept: float | None = None
    shrink_lambda: float = 0.9

    def as_row(self) -> dict:
        return asdict(self)


def as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def platt(p: Column, a, b, flip=False) -> Column:
    q = F.when(as_col(flip), 1.0 - p).otherwise(p)
    return sigmoid(as_col(a) * logit(q) + as_col(b))


def capped_logit(p: Column, cap) -> Column:
    """logit(p) clamped to [-cap, cap]; null stays null."""
    z = logit(p)
    cap = as_col(cap)
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(z, -cap), cap))


def blend(df: DataFrame, params, p_model: str = "p_model", p_mkt: str = "p_mkt",
          lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    """Add p_market_cal, p_meta, p_final and edge.

    ``params`` is a ``BlendParams`` or a mapping of its fields to values or
    Columns (for example scalar subqueries over a fitted-constants table).
    Rows without a market price keep the model probability and a null edge.
    """
    P = params.as_row() if isinstance(params, BlendParams) else params
    pm, pk = F.col(p_model), F.col(p_mkt)
    cal = F.when(pk.isNotNull(), platt(pk, P["platt_a"], P["platt_b"], P["mkt_flip"]))
    out = df.select("*", cal.alias("p_market_cal"))
    pc = F.col("p_market_cal")
    zm = (capped_logit(pm, P["cap_model"]) - as_col(P["mean_model"])) / as_col(P["scale_model"])
    zk = (capped_logit(pc, P["cap_market"]) - as_col(P["mean_market"])) / as_col(P["scale_market"])
    stacked = sigmoid(as_col(P["intercept"]) + as_col(P["coef_model"]) * zm
                      + as_col(P["coef_market"]) * zk)
    meta = F.when(pc.isNull() | as_col(P["coef_model"]).isNull(), pm).otherwise(stacked)
    out = out.select("*", meta.alias("p_meta"))
    lam = as_col(P["shrink_lambda"])
    final = F.when(pc.isNull(), clamp(pm, lo, hi)).otherwise(
        clamp(lam * F.col("p_meta") + (1.0 - lam) * pc, lo, hi))
    return out.select("*", final.alias("p_final")).withColumn("edge", F.col("p_final") - pc)


def in_band(c: Column, lo: float, hi: float) -> Column:
    return F.coalesce(c.between(lo, hi), F.lit(False))


def overlay_filter(df: DataFrame, prob_low: float = 0.10, prob_high: float = 0.90,
                   edge_min: float = 0.05, edge_max: float = 0.20) -> DataFrame:
    """Games whose final and market probabilities and absolute edge lie in the band."""
    return df.where(in_band(F.col("p_final"), prob_low, prob_high)
                    & in_band(F.col("p_market_cal"), prob_low, prob_high)
                    & in_band(F.abs(F.col("edge")), edge_min, edge_max))


def line_movement(odds: DataFrame) -> DataFrame:
    """How each bookmaker's home-win probability moved from its first to its last quote before kick-off.

    A pull is a quote of a bookmaker that prices both sides.  Names match by their letters and digits;
    the last price in the document wins, and a price of 0 is none.  Repeated rows count once, and the
    order in which pulls arrive never matters.  A pull without a readable kick-off time is left out.
    """
    def plain(name: Column) -> Column:
        return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")

    def price(side: str) -> Column:
        own = F.filter("bookmakers", lambda b: b["key"] == F.col("bookmaker"))
        markets = F.filter(F.flatten(F.transform(own, lambda b: F.coalesce(b["markets"], F.array()))), lambda m: m["key"] == "h2h")
        outcomes = F.flatten(F.transform(markets, lambda m: F.coalesce(m["outcomes"], F.array())))
        fits = F.filter(outcomes, lambda o: (plain(o["name"]) == plain(F.col(side))) & (o["price"] != 0) & ~F.isnan(o["price"]))
        return F.try_element_at(fits, F.lit(-1))["price"]

    before = F.col("pulled_at") < F.try_to_timestamp("commence_time")
    keys = F.array_distinct(F.transform("bookmakers", lambda b: b["key"]))
    quotes = (odds.where(before).distinct().select("*", F.explode(keys).alias("bookmaker")).where(F.col("bookmaker").isNotNull())
              .select("event_id", "bookmaker", "pulled_at", price("home_team").alias("_home"), price("away_team").alias("_away"))
              .where("_home is not null and _away is not null")
              .select("event_id", "bookmaker", "pulled_at", american_to_prob("_home").alias("_home"), american_to_prob("_away").alias("_away")))
    quote = F.struct("pulled_at", (F.col("_home") / (F.col("_home") + F.col("_away"))).alias("p"),
                     (F.col("_home") + F.col("_away") - 1).alias("margin"))
    ends = quotes.groupBy("event_id", "bookmaker").agg(F.count("*").alias("n_quotes"), F.min(quote).alias("_open"), F.max(quote).alias("_close"))
    return ends.select(
        "event_id", "bookmaker", "n_quotes", F.col("_open.pulled_at").alias("opened_at"), F.col("_close.pulled_at").alias("closed_at"),
        F.col("_open.p").alias("p_open"), F.col("_close.p").alias("p_close"), (F.col("_close.p") - F.col("_open.p")).alias("move"),
        F.col("_close.margin").alias("margin_close"))
