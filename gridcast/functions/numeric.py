"""Numeric expressions: safe division, clamps, rounding, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.text import col_of


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp that keeps null as null (``greatest``/``least`` would skip it)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round1_half_even(c: Column | str) -> Column:
    """Round to one decimal, ties to even, as ``rint(x * 10) / 10``."""
    return F.rint(col_of(c) * 10.0) / 10.0


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or null."""
    return F.when(cond, 1).otherwise(0)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(0))
