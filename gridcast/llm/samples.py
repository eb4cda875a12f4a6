"""Samples of labelled rows that stay small for any corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def even_sample(rows: DataFrame, label: str, each: int, seed: int = 3) -> DataFrame:
    """About `each` rows of every label, drawn by a hash of doc_id; all of a rarer label.

    Null labels are left out. The labels must be few: their counts are gathered.
    """
    counts = {row[label]: row["count"] for row in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    steps = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(steps))
    kept = F.lit(False)
    for value, count in sorted(counts.items()):
        kept = kept | ((F.col(label) == value) & (draw < int(steps * min(1.0, each / count))))
    return rows.where(kept)
