"""Deal documents to shards so that every shard matches the mixture of sources.

The rows of each source are put in seeded random order and ranked. A row's fractional rank, its
rank over the size of its source, spreads each source evenly between 0 and 1; cutting the order of
fractional ranks into equal runs gives every shard the same share of every source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranks are taken within this many buckets per order, so that no task ranks a whole source.
BUCKETS = 4096


def _ranked(rows: DataFrame, counted: DataFrame, group: Column, bucket: Column, order: list[Column]) -> DataFrame:
    """Add each row's `rank` within its group, from 0, and the `total` of the group.

    `counted` are the same rows, or a narrower view of them, from which bucket sizes are counted.
    """
    keys = [group.alias("_group"), bucket.alias("_bucket")]
    counts = counted.groupBy(*keys).agg(F.count("*").alias("_n"))
    by_group = Window.partitionBy("_group")
    before = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_group", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                           F.sum("_n").over(by_group).alias("total"))
    within = Window.partitionBy("_group", "_bucket").orderBy(*order)
    numbered = rows.select("*", *keys).withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(starts, ["_group", "_bucket"])
            .withColumn("rank", F.col("_start") + F.col("_row"))
            .drop("_group", "_bucket", "_start", "_row"))


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """Return (doc_id, size, text_crc32, source, shard, slot) for every row.

    Shard sizes differ by one row at most, and each source is spread evenly over all shards. `slot`
    numbers the rows of a shard from 0 in a mixed order of sources. `size` is the text's UTF-8 bytes
    plus 8; a null text counts as empty. A null source is a source of its own. The same rows and
    seed give the same shards; repeated rows are dealt one by one.
    """
    shuffle = F.xxhash64(F.lit(seed), "doc_id")
    source = F.struct(F.coalesce("source", F.lit("")), F.col("source").isNull())
    bucket = F.shiftrightunsigned(shuffle, 52)
    body = F.coalesce("text", F.lit("")).cast("binary")
    slim = docs.select("doc_id", "source", (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    order = [shuffle, F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    in_source = _ranked(slim, docs.select("doc_id", "source"), source, bucket, order)
    mixed = in_source.withColumn("_share", (F.col("rank") + 0.5) / F.col("total")).drop("rank", "total")
    place = F.floor(F.col("_share") * BUCKETS)
    overall = _ranked(mixed, mixed, F.lit(0), place, [F.col("_share"), *order])
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (overall.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select("doc_id", "size", "text_crc32", "source", F.col("shard").cast("int").alias("shard"), "slot"))
