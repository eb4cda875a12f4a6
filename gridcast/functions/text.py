"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, including tabs and Unicode space separators.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim every kind of white space at both ends (``trim`` leaves tabs).

    Text that begins and ends with visible ASCII characters, as most does, skips the slower pattern.
    """
    c = col_of(c)
    clean = c.substr(1, 1).between("!", "~") & c.substr(-1, 1).between("!", "~")
    return F.when(clean, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def strip_upper(c: Column | str) -> Column:
    return F.upper(strip(c))


def strip_lower(c: Column | str) -> Column:
    return F.lower(strip(c))


def normalise_name(c: Column | str) -> Column:
    """Club-name key: lower case, only a-z, 0-9 and spaces, single spaces, trimmed."""
    kept = F.regexp_replace(F.lower(col_of(c)), "[^a-z0-9 ]", "")
    return F.trim(F.regexp_replace(kept, " +", " "))


def contains_any(c: Column | str, needles: list[str]) -> Column:
    """1 when the lower-cased text contains any needle, 0 otherwise (null gives 0)."""
    text = F.lower(col_of(c))
    hit = None
    for needle in needles:
        cond = F.coalesce(text.contains(needle), F.lit(False))
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, 1).otherwise(0)
