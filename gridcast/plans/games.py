"""Game-table jobs: latest versions, labels, context, scores, vocabularies, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import plays as P
from gridcast.operators import schedule as S
from gridcast.operators import vocab as V
from gridcast.operators.teams import canonical_teams as canonical_codes
from gridcast.plans.run import Run, require_columns
from gridcast.sources.schemas import SCHEDULE_REQUIRED
from gridcast.sources.tables import table_path

GAMES_CORE_COLUMNS = [
    "game_id", "league", "season", "week", "gameday", "home_team", "away_team",
    "home_score", "away_score", "y_home", "margin", "total_points", "rest_diff",
    "is_div", "is_prime", "temp", "wind", "home_team_id", "away_team_id",
    "home_qb_idx", "away_qb_idx", "home_coach_idx", "away_coach_idx"]

SPLITS = {"train": (2018, 2022), "validate": (2023, 2023), "test": (2024, 2024)}


def split_of(season: str = "season"):
    s = F.col(season)
    expr = None
    for name, (lo, hi) in SPLITS.items():
        cond = s.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published version of every game."""
    return Run(spark, folder, "keep_last").feeds.latest_schedule


def canonical_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Every team code written in the feeds mapped to the club's current code."""
    f = Run(spark, folder, "canonical_teams").feeds
    return canonical_codes(f.schedules, f.plays_raw, f.injuries, f.teams)


def label_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Home result (ties one half), margin and total of every game."""
    g = S.label_outcomes(Run(spark, folder, "label_outcomes").feeds.latest_schedule, "half")
    return g.select("game_id", "y_home", "margin", "total_points")


def game_context(spark: SparkSession, folder: str) -> DataFrame:
    g = S.game_context(Run(spark, folder, "game_context").feeds.latest_schedule)
    return g.select("game_id", "rest_diff", "is_div", "kick_hour", "is_prime")


def median_fill(spark: SparkSession, folder: str) -> DataFrame:
    g = S.median_fill(Run(spark, folder, "median_fill").feeds.latest_schedule, ["temp", "wind"])
    return g.select("game_id", "temp", "wind", "temp_median", "wind_median")


def one_hot_roof_surface(spark: SparkSession, folder: str) -> DataFrame:
    g = S.one_hot_roof_surface(Run(spark, folder, "one_hot").feeds.latest_schedule)
    return g.select("game_id", *[f"roof_{c}" for c in S.ROOF_CATEGORIES],
                    *[f"surface_{c}" for c in S.SURFACE_CATEGORIES])


def weather_flags(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "weather_flags").feeds
    return S.weather_flags(f.games_all, f.teams).select("game_id", "precip", "snow", "altitude_flag")


def travel_flags(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "travel_flags").feeds
    return S.travel_flags(f.games_all, f.teams).select(
        "game_id", "tz_travel_away", "east_travel_away", "west_travel_away")


def games_to_teams(spark: SparkSession, folder: str) -> DataFrame:
    return S.games_to_teams(Run(spark, folder, "games_to_teams").feeds.games_all)


def market_probability(spark: SparkSession, folder: str) -> DataFrame:
    g = S.market_probability(Run(spark, folder, "market_probability").feeds.latest_schedule)
    return g.select("game_id", "imp_home", "imp_away", "p_market", "source")


def final_scores(spark: SparkSession, folder: str) -> DataFrame:
    return P.final_scores(Run(spark, folder, "final_scores").feeds.plays_raw)


def scores_with_fallback(games: DataFrame, plays: DataFrame | None = None,
                         final: DataFrame | None = None) -> DataFrame:
    """Schedule scores, each side falling back on its own to the plays' final score.

    ``final`` may be a maintained final-score table instead of raw ``plays``.
    """
    fs = (final if final is not None else P.final_scores(plays)).select(
        "game_id", "final_home_score", "final_away_score")
    g = games.join(fs, "game_id", "left")
    from_plays = ((F.col("home_score").isNull() & F.col("final_home_score").isNotNull())
                  | (F.col("away_score").isNull() & F.col("final_away_score").isNotNull()))
    src = (F.when(F.col("home_score").isNotNull() & F.col("away_score").isNotNull(), "schedule")
            .when(from_plays, "plays"))
    return (g.withColumn("score_source", src)
             .withColumn("home_score", F.coalesce("home_score", "final_home_score"))
             .withColumn("away_score", F.coalesce("away_score", "final_away_score"))
             .drop("final_home_score", "final_away_score"))


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    f = Run(spark, folder, "attach_scores").feeds
    reg = f.latest_schedule.where(F.col("game_type") == "REG")
    return scores_with_fallback(reg, f.plays_raw).select(
        "game_id", "home_score", "away_score", "score_source")


def games_base(run: Run, final: DataFrame | None = None) -> DataFrame:
    """REG games with scores, labels (ties dropped), context and filled weather.

    Staged once: the medians, the vocabularies and the id encoding all read it,
    and the play scan behind the score fallback must not repeat for each.
    """
    def build() -> DataFrame:
        f = run.feeds
        g = scores_with_fallback(f.games_reg, f.plays_raw, final).drop("score_source")
        return S.game_context(S.label_outcomes(g, tie_mode="drop"))
    return S.median_fill(run.stage(build, "games_base"), ["temp", "wind"])


def build_games_core(run: Run, check: bool = True,
                     final: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(games_core, vocab) written as tables of the run."""
    spark = run.spark
    if run.folder is not None:
        require_columns(spark, table_path(run.folder, "schedules"), SCHEDULE_REQUIRED)
    base = games_base(run, final)
    vocab = run.stage(lambda: V.build_vocab(base), "vocab")
    core = run.stage(V.encode_ids(base, vocab).select(*GAMES_CORE_COLUMNS), "games_core")
    if check:
        check_games_core(core)
    return core, vocab


class ContractViolation(ValueError):
    pass


def check_games_core(core: DataFrame) -> None:
    """One row per game_id and y_home in {0, 1} or null (one aggregate pass)."""
    row = core.agg(F.count(F.lit(1)).alias("n"),
                   F.count_distinct("game_id").alias("keys"),
                   F.count_if(F.col("y_home").isNotNull() & ~F.col("y_home").isin(0.0, 1.0))
                   .alias("bad_y")).first()
    if row["n"] != row["keys"]:
        raise ContractViolation(f"games_core has {row['n']} rows for {row['keys']} game ids")
    if row["bad_y"]:
        raise ContractViolation(f"games_core has {row['bad_y']} labels outside {{0, 1}}")


def games_core(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regular-season game: labels, context, filled weather, encoded ids."""
    core, _ = build_games_core(Run(spark, folder, "games_core"))
    return core


def build_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Team, quarterback and coach vocabularies over the game table."""
    run = Run(spark, folder, "build_vocab")
    return V.build_vocab(games_base(run))


def encode_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids from vocabularies fitted on the training seasons only."""
    run = Run(spark, folder, "encode_ids")
    base = games_base(run)
    lo, hi = SPLITS["train"]
    vocab = run.stage(lambda: V.build_vocab(base.where(F.col("season").between(lo, hi))), "vocab_train")
    return V.encode_ids(base, vocab).select("game_id", *V.ID_COLUMNS)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    core, _ = build_games_core(Run(spark, folder, "time_split"), check=False)
    return core.select("game_id", "season", split_of().alias("split"),
                       F.col("y_home").isNotNull().alias("usable"))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    core = games_base(Run(spark, folder, "label_distribution"))
    return core.groupBy("season", "y_home").agg(F.count(F.lit(1)).alias("n_games"))


def complete_rows_by_season(spark: SparkSession, folder: str) -> DataFrame:
    g = Run(spark, folder, "complete_rows").feeds.latest_schedule
    lines = ["spread_line", "total_line", "home_moneyline", "away_moneyline"]
    complete = None
    for c in lines:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return g.groupBy("season").agg(F.count(F.lit(1)).alias("n_games"),
                                   F.count_if(complete).alias("n_complete"))
