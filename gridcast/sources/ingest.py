"""Landing jobs: declared schemas, clean keys, canonical codes, quarantine, partitioned writes.

Landed tables are partitioned by season alone and written with dynamic partition
overwrite, so re-running a load replaces exactly the seasons it carries, leaves
no row of an earlier load in them and never duplicates rows.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import strip_lower, strip_upper
from gridcast.operators.injuries import INJURY_CANDIDATES, conform_columns
from gridcast.operators.schedule import keep_last
from gridcast.operators.teams import canonicalize
from gridcast.sources.schemas import PLAYS, SCHEDULE_REQUIRED
from gridcast.sources.tables import nan_to_null

DATE_CANDIDATES = ["gameday", "game_date", "start_time"]

INGESTED_SCHEDULE_COLUMNS = [
    "game_id", "league", "season", "week", "game_type", "gameday", "gametime", "home_team",
    "away_team", "home_score", "away_score", "roof", "surface", "temp", "wind", "spread_line",
    "total_line", "home_moneyline", "away_moneyline", "updated_at"]

INGESTED_INJURY_COLUMNS = ["season", "week", "team", "player_id", "position", "status",
                           "report_date"]


class MissingColumnsError(ValueError):
    pass


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).format(fmt).save(path))


def land_plays(raw: DataFrame, schedules: DataFrame, teams: DataFrame) -> DataFrame:
    """Plays of a raw delivery, with ``status`` 'clean' or 'orphan'.

    The raw frame is conformed to the declared schema (absent columns become
    null), NaN becomes null, codes become canonical, repeats collapse to one
    row per (game_id, play_id).  Orphans are plays of unknown games.
    """
    present = set(raw.columns)
    conformed = raw.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in PLAYS.fields])
    plays = canonicalize(nan_to_null(conformed).dropDuplicates(["game_id", "play_id"]),
                         ["posteam", "defteam"], teams)
    games = schedules.select(F.col("game_id").alias("_known")).distinct()
    return (plays.join(games, F.col("game_id") == F.col("_known"), "left")
                 .withColumn("status", F.when(F.col("_known").isNull(), "orphan").otherwise("clean"))
                 .drop("_known"))


def ingest_plays_to(spark: SparkSession, plays_path: str, schedules: DataFrame, teams: DataFrame,
                    out_dir: str) -> DataFrame:
    """Land plays under ``out_dir`` and return the clean ones of the seasons of this load.

    Clean and orphan plays of a season share its partition, so loading a season again replaces both.
    Within a file they lie apart, and readers of one status skip the other.
    """
    raw = spark.read.parquet(plays_path)
    landed = land_plays(raw, schedules, teams).sortWithinPartitions("season", "status")
    write_partitions(landed, f"{out_dir}/season_plays", ["season"])
    clean = spark.read.parquet(f"{out_dir}/season_plays").where(F.col("status") == "clean")
    seasons = raw.select(F.col("season").cast("int").alias("_season")).distinct()
    kept = clean.join(F.broadcast(seasons), F.col("season").eqNullSafe(F.col("_season")), "left_semi")
    return kept.select(*[f.name for f in PLAYS.fields])


def require(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"schedule feed lacks required columns {missing}")


def land_schedules(raw: DataFrame, teams: DataFrame) -> DataFrame:
    """Latest version per game with canonical codes and cleaned roof and surface."""
    require(raw, SCHEDULE_REQUIRED)
    date_src = next((c for c in DATE_CANDIDATES if c in raw.columns), None)
    gameday = (F.to_date(F.col(date_src)) if date_src else F.lit(None).cast("date")).alias("gameday")
    cols = [c for c in raw.columns if c not in DATE_CANDIDATES]
    df = nan_to_null(raw.select(*cols, gameday))
    for c in INGESTED_SCHEDULE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None))
    latest = canonicalize(keep_last(df), ["home_team", "away_team"], teams)
    return latest.select(*[strip_lower(c).alias(c) if c in ("roof", "surface") else F.col(c)
                           for c in INGESTED_SCHEDULE_COLUMNS])


def season_inputs(spark: SparkSession, path: str) -> list[str]:
    """The folders of a table partitioned by season, one for each season; else the table itself.

    Only file names are read, so a damaged file does not matter here.
    """
    files = spark.read.schema("season int").parquet(path).inputFiles()
    folders = sorted({unquote(f).rsplit("/", 1)[0] for f in files})
    return folders if folders and all("/season=" in f for f in folders) else [path]


def read_tolerant(spark: SparkSession, paths: list[str]) -> tuple[DataFrame | None, list[str]]:
    """Union of the readable inputs, by name; unreadable ones are skipped and reported.

    An input named like ``.../season=2024`` gets its season from its name.
    """
    frames, skipped = [], []
    for p in paths:
        root, named, _ = p.partition("/season=")
        try:
            df = (spark.read.option("basePath", root) if named else spark.read).parquet(p)
            df.count()  # reads the footer of every file, which a damaged one lacks
            frames.append(df)
        except (PySparkException, Py4JJavaError):
            skipped.append(p)
    if not frames:
        return None, skipped
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), skipped


def land_injuries(raw: DataFrame | None, teams: DataFrame, spark: SparkSession) -> DataFrame:
    """Declared schema, canonical team, trimmed upper-case position and status, distinct."""
    if raw is None:
        return spark.createDataFrame([], "season int, week int, team string, player_id string, "
                                         "position string, status string, report_date date")
    conformed = conform_columns(raw, INJURY_CANDIDATES, keep=["player_id", "report_date"])
    conformed = canonicalize(conformed, ["team"], teams)
    return conformed.select(
        "season", "week", "team", F.col("player_id").cast("string").alias("player_id"),
        strip_upper("position").alias("position"), strip_upper("status").alias("status"),
        F.col("report_date").cast("date").alias("report_date")).distinct()

