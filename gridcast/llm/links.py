"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import cut_lineage


def _stars(links: DataFrame, centre: str, leaf: str) -> DataFrame:
    """Link every `leaf` of a centre, and the centre itself, to the smallest id among them."""
    lowest = (links.groupBy(F.col(centre).alias("centre")).agg(F.min(leaf).alias("low"))
              .select("centre", F.least("centre", "low").alias("lowest")))
    joined = links.join(lowest, links[centre] == lowest["centre"])
    own = lowest.select(F.col("centre").alias("high"), F.col("lowest").alias("low"))
    return joined.select(F.col(leaf).alias("high"), F.col("lowest").alias("low")).unionByName(own)


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (id, component) for every linked id; a component is named by its smallest id.

    Each pass re-links neighbours to the smallest id around them, first over all neighbours and
    then over the smaller ones, until every component is a star. Joins carry a hot centre's rows;
    no neighbour list is ever gathered. Null ids link with nothing; ids without a link are absent.
    Every pass is checkpointed, so a lost executor costs one pass at most.
    """
    current = cut_lineage(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        wide = _stars(both, "high", "low").where("high > low").distinct()
        current = cut_lineage(_stars(wide, "high", "low").where("high > low").distinct())
    rest = current.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return rest.unionByName(rest.select(F.col("component").alias("id"), "component").distinct())
