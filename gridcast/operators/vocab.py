"""Token vocabularies and id encoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.panel import ordinal

PAD, UNK = "<PAD>", "<UNK>"
PAD_IDX, UNK_IDX = 0, 1

# vocabulary name -> the game columns whose tokens it pools
VOCAB_SOURCES = {
    "team": ["home_team", "away_team"],
    "qb": ["home_qb_id", "away_qb_id"],
    "coach": ["home_coach", "away_coach"],
}

# encoded column -> (vocabulary, token column)
ID_COLUMNS = {
    "home_team_id": ("team", "home_team"),
    "away_team_id": ("team", "away_team"),
    "home_qb_idx": ("qb", "home_qb_id"),
    "away_qb_idx": ("qb", "away_qb_id"),
    "home_coach_idx": ("coach", "home_coach"),
    "away_coach_idx": ("coach", "away_coach"),
}


def vocab_tokens(games: DataFrame, sources: dict[str, list[str]] = VOCAB_SOURCES) -> DataFrame:
    """(vocab, token) rows: every non-null token of the pooled columns, once."""
    parts = [games.select(F.lit(v).alias("vocab"), F.col(c).cast("string").alias("token"))
             for v, cols in sources.items() for c in cols]
    return reduce(DataFrame.unionByName, parts).where(F.col("token").isNotNull()).distinct()


def build_vocab(games: DataFrame, sources: dict[str, list[str]] = VOCAB_SOURCES) -> DataFrame:
    """<PAD> 0, <UNK> 1, then distinct tokens in code-point order from 2.

    Indices come from a distributed ordinal (range partitioning plus
    per-partition offsets), so a vocabulary of any size is never ranked in one
    task.
    """
    spark = games.sparkSession
    ranked = ordinal(vocab_tokens(games, sources), ["vocab"], ["token"], "idx", start=2)
    specials = spark.createDataFrame(
        [(v, tok, idx) for v in sources for tok, idx in ((PAD, PAD_IDX), (UNK, UNK_IDX))],
        "vocab string, token string, idx int")
    return specials.unionByName(ranked.select("vocab", "token", "idx"))


def extend_vocab(vocab: DataFrame, games: DataFrame, sources: dict[str, list[str]] = VOCAB_SOURCES) -> DataFrame:
    """Add the tokens that a vocabulary lacks behind its last index; known ones keep theirs."""
    new = vocab_tokens(games, sources).join(vocab, ["vocab", "token"], "left_anti")
    last = vocab.groupBy("vocab").agg(F.max("idx").alias("_last"))
    added = ordinal(new, ["vocab"], ["token"], "_place").join(last, "vocab")
    return vocab.unionByName(added.select("vocab", "token", (F.col("_last") + F.col("_place")).cast("int").alias("idx")))


def encode_ids(games: DataFrame, vocab: DataFrame,
               columns: dict[str, tuple[str, str]] = ID_COLUMNS) -> DataFrame:
    """Add one integer id per (vocabulary, token column); null or unknown gives <UNK>.

    The six lookups are one join: tokens are unpivoted to rows, joined to the
    vocabulary once on (vocab, token) and pivoted back by game.
    """
    slots = list(columns)
    long = games.select("game_id", F.inline(F.array(*[
        F.struct(F.lit(slot).alias("_slot"), F.lit(v).alias("vocab"),
                 F.col(tok).cast("string").alias("token"))
        for slot, (v, tok) in columns.items()])))
    # null tokens have no entry and would all meet in one partition
    found = (long.where(F.col("token").isNotNull()).join(vocab.select("vocab", "token", "idx"), ["vocab", "token"], "left")
             .groupBy("game_id")
             .agg(*[F.max(F.when(F.col("_slot") == s, F.col("idx"))).alias(f"_id_{s}")
                    for s in slots]))
    out = games.join(found, "game_id", "left")
    return out.select(*games.columns,
                      *[F.coalesce(F.col(f"_id_{s}"), F.lit(UNK_IDX)).cast("int").alias(s)
                        for s in slots])
