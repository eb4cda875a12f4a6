"""Panel (entity x time) window operators and distributed ordering helpers.

Rolling frames count rows, not days, and run on across seasons.  All window
expressions of one call share one partition/order spec, so Spark evaluates them
in a single exchange and a single Window operator.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage


def rolling_mean(c: str, w, lo: int, min_count: int) -> Column:
    """Mean of non-null values on the ``lo`` previous rows, if at least ``min_count``."""
    frame = w.rowsBetween(-lo, -1)
    return F.when(F.count(c).over(frame) >= min_count, F.avg(c).over(frame))


def lagged_form(df: DataFrame, entity: list[str], order: list[str], stats: list[str],
                prefix: str = "", shift: bool = True, short: int = 4, long: int = 8,
                short_min: int = 2, long_min: int = 3) -> DataFrame:
    """Previous value and rolling means over earlier rows per entity.

    Adds ``<p><s>_l4`` (mean of the previous ``short`` rows, at least
    ``short_min`` non-null), ``<p><s>_l8`` and ``<p><s>_trend`` (l4 - l8).  With
    ``shift`` the raw column is replaced by its previous row's value.  A row
    never sees its own or later rows.
    """
    w = Window.partitionBy(*entity).orderBy(*order)
    out = []
    for s in stats:
        l4 = rolling_mean(s, w, short, short_min)
        l8 = rolling_mean(s, w, long, long_min)
        if shift:
            out.append(F.lag(s).over(w).alias(f"{prefix}{s}"))
        out += [l4.alias(f"{prefix}{s}_l4"), l8.alias(f"{prefix}{s}_l8"),
                (l4 - l8).alias(f"{prefix}{s}_trend")]
    keep = [c for c in df.columns if not (shift and c in stats)]
    return df.select(*keep, *out)


def row_means(size: int, spans: dict[int, int]) -> Callable[[Column], Column]:
    """A function of rows of ``size`` values, laid end to end in one array, that averages them by place.

    ``spans`` maps how many of the last rows to average to how many known values that takes at least.
    The result has ``size`` means for each span, null where too few values are known.
    """
    most = max(spans)

    @F.arrow_udf("array<double>")
    def means(rows: pa.Array) -> pa.Array:
        flat = rows.flatten()
        counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) // size
        owner = np.repeat(np.arange(len(rows)), counts)
        age = np.repeat(np.cumsum(counts), counts) - np.arange(len(owner))  # 1 for the last row
        recent = age <= most
        at = owner[recent], most - age[recent]
        values, known = np.zeros((len(rows), most, size)), np.zeros((len(rows), most, size), bool)
        values[at] = flat.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, size)[recent]
        known[at] = flat.is_valid().to_numpy(zero_copy_only=False).reshape(-1, size)[recent]
        found = [(values[:, -span:].sum(axis=1), known[:, -span:].sum(axis=1), least) for span, least in spans.items()]
        out = np.concatenate([total / np.maximum(n, 1) for total, n, _ in found], axis=1)
        few = np.concatenate([n < least for _, n, least in found], axis=1)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * (size * len(spans))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out.ravel(), pa.float64(), mask=few.ravel()))
    return means


def slope_of_values(vals: Column, min_n: int = 3) -> Column:
    """Least-squares slope of an array of values against x = 0..n-1 (null below min_n)."""
    n = F.size(vals).cast("double")
    centred = F.transform(vals, lambda y, j: y * (j - (n - 1.0) / 2.0))
    num = F.aggregate(centred, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(n >= min_n, num / (n * (n * n - 1.0) / 12.0))


def rolling_slope(df: DataFrame, entity: list[str], order: list[str], stats: list[str],
                  span: int = 8, k: int = 5, min_n: int = 3, suffix: str = "_slope5") -> DataFrame:
    """Slope of the last ``k`` non-null values among the ``span`` earlier rows.

    ``collect_list`` skips nulls, so gaps close up: positions count kept values.
    The window only gathers the arrays; the slopes are a plain projection.
    """
    w = Window.partitionBy(*entity).orderBy(*order).rowsBetween(-span, -1)
    arrs = df.select(*df.columns, *[F.collect_list(s).over(w).alias(f"_arr_{s}") for s in stats])
    last = arrs.select(*df.columns, *[
        F.slice(F.col(f"_arr_{s}"), F.greatest(F.size(f"_arr_{s}") - (k - 1), F.lit(1)), k)
        .alias(f"_last_{s}") for s in stats])
    return last.select(*df.columns, *[slope_of_values(F.col(f"_last_{s}"), min_n).alias(f"{s}{suffix}")
                                      for s in stats])


def rolling_means_filled(df: DataFrame, entity: list[str], order: list[str], stats: list[str],
                         windows: tuple[int, int] = (4, 8)) -> DataFrame:
    """Compact form: means over the previous rows (at least one), delta, nulls as 0."""
    w = Window.partitionBy(*entity).orderBy(*order)
    a, b = windows
    out = []
    for s in stats:
        ma = F.avg(s).over(w.rowsBetween(-a, -1))
        mb = F.avg(s).over(w.rowsBetween(-b, -1))
        out += [F.coalesce(ma, F.lit(0.0)).alias(f"{s}_l{a}_mean"),
                F.coalesce(mb, F.lit(0.0)).alias(f"{s}_l{b}_mean"),
                F.coalesce(ma - mb, F.lit(0.0)).alias(f"{s}_delta_l{a}_l{b}")]
    return df.select(*[c for c in df.columns if c not in stats], *out)


def keep_last_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple (a grouped ``max_by``)."""
    cols = df.columns
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
              .select("_r.*"))


def prefix_sum(df: DataFrame, groups: list[str], order: list[str], value: Column,
               out: str, inclusive: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` within each group, in ``order``, computed distributedly.

    Rows are range-partitioned on (groups, order) and checkpointed, so each
    partition holds a contiguous slice of the order.  Per-partition totals (at
    most groups x partitions rows) give each slice its offset; the running sum
    inside a slice is a window over that slice only.  No group is ever gathered
    into a single task, however large it is.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.withColumn("_v", value)
                           .repartitionByRange(n, *groups, *order)
                           .withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy(*groups, "_pid").agg(F.sum("_v").alias("_tot"))
    wo = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_pid",
                            F.coalesce(F.sum("_tot").over(wo), F.lit(0)).alias("_off"))
    hi = 0 if inclusive else -1
    wl = (Window.partitionBy(*groups, "_pid").orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, hi))
    local = ranged.withColumn("_loc", F.coalesce(F.sum("_v").over(wl), F.lit(0)))
    return (local.join(offsets, [*groups, "_pid"], "left")
                 .withColumn(out, F.col("_off") + F.col("_loc"))
                 .drop("_v", "_pid", "_off", "_loc"))


def ordinal(df: DataFrame, groups: list[str], order: list[str], out: str,
            start: int = 1) -> DataFrame:
    """Position of each row within its group (``order`` must be unique per group)."""
    res = prefix_sum(df, groups, order, F.lit(1).cast("long"), "_ord", inclusive=True)
    return res.withColumn(out, (F.col("_ord") + (start - 1)).cast("int")).drop("_ord")


def exact_percentiles(df: DataFrame, value: Column, shares: list[float]) -> tuple[int, list[float | None]]:
    """Count of non-null values and their percentiles, interpolated between closest ranks.

    Values are ranked over all partitions, so no task holds them all.
    """
    ranked = ordinal(df.select(value.cast("double").alias("_x")).where("_x is not null"), [], ["_x"], "_rank", start=0)
    ranked = cut_lineage(ranked)
    n = ranked.count()
    places = [share * (n - 1) for share in shares]
    at = {int(place) + step for place in places for step in (0, 1)}
    found = dict(ranked.where(F.col("_rank").isin(*at)).select("_rank", "_x").collect()) if n else {}
    return n, [found[int(p)] + (p - int(p)) * (found.get(int(p) + 1, found[int(p)]) - found[int(p)]) if n else None
               for p in places]
