"""Render logged conversations as training text, once per conversation.

Chat services log a conversation again after every turn, so a log holds many snapshots that are
prefixes of longer ones. A hash of every prefix of turns identifies them, and only conversations
that prefix no other are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turn numbers that one rendered part spans; ordinary conversations have a single part.
PART_TURNS = 256


def turn_prefixes(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Return distinct turns with (conv_id, part, turn, role, text, length, low, high).

    `length` counts the turns up to this one and `low` and `high` hash them: each turn adds the
    hash of its number, role and text. Turns are hashed in parts, whose totals are then added to
    the parts behind them, so a very long conversation is spread over many tasks.
    """
    keys = [F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")]
    distinct = (turns.select("conv_id", *keys).distinct()
                .withColumn("part", F.floor(F.col("turn") / part_turns))
                .withColumn("_low", F.xxhash64("turn", "role", "text"))
                .withColumn("_high", F.xxhash64(F.lit(1), "turn", "role", "text")))
    conv = F.coalesce("conv_id", F.lit(0)), F.col("conv_id").isNull()
    distinct = distinct.withColumn("_conv", F.struct(*conv))
    within = Window.partitionBy("_conv", "part").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (distinct.groupBy("_conv", "part")
             .agg(F.count("*").alias("n"), F.bit_xor("_low").alias("l"), F.bit_xor("_high").alias("h"))
             .select("_conv", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n"),
                     F.coalesce(F.bit_xor("l").over(before), F.lit(0)).alias("_l"),
                     F.coalesce(F.bit_xor("h").over(before), F.lit(0)).alias("_h")))
    running = distinct.select("*", F.count("*").over(within).alias("length"),
                              F.bit_xor("_low").over(within).alias("low"), F.bit_xor("_high").over(within).alias("high"))
    return (running.join(parts, ["_conv", "part"])
            .select("conv_id", "part", "turn", "role", "text", "_conv", (F.col("length") + F.col("_n")).alias("length"),
                    F.col("low").bitwiseXOR(F.col("_l")).alias("low"), F.col("high").bitwiseXOR(F.col("_h")).alias("high")))


def render_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Return (conv_id, part, first_turn, n_turns, copies, text) of every maximal conversation.

    A conversation that is a prefix of a longer one is left out; of equal conversations the one
    of the smallest conv_id stays and `copies` counts them all. Each turn is rendered as
    `<|role|>`, a line break, its text and `<|end|>`. A conversation of more than `part_turns`
    turn numbers is returned in several parts, to be joined in order.

    Snapshots number their turns alike. Exact repeats of a turn count once; different turns of the
    same number follow in the order of role and text. A null turn number comes first, a null role
    or text is empty, and the rows with a null conv_id form one conversation.
    """
    prefixes = turn_prefixes(turns, part_turns)
    hashes = ["length", "low", "high"]
    last = prefixes.groupBy("_conv").agg(F.max(F.struct(*hashes)).alias("end")).select("_conv", "end.*")
    unique = last.groupBy(*hashes).agg(F.min("_conv").alias("_conv"), F.count("*").alias("copies"))
    inner = (prefixes.select("_conv", *hashes).join(last.select("_conv", F.col("length").alias("_last")), "_conv")
             .where("length < _last").select(*hashes).distinct())
    kept = unique.join(inner, hashes, "left_anti").select("_conv", "copies")
    turn = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>\n"))
    ordered = F.array_sort(F.collect_list(F.struct("length", turn.alias("turn_text"))))
    return (prefixes.join(kept, "_conv").groupBy("_conv", "part")
            .agg(F.first("conv_id").alias("conv_id"), F.min("turn").alias("first_turn"),
                 F.count("*").alias("n_turns"), F.first("copies").alias("copies"), ordered.alias("turns"))
            .select("conv_id", "part", "first_turn", "n_turns", "copies",
                    F.array_join(F.transform("turns", lambda x: x["turn_text"]), "").alias("text")))
