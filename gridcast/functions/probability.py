"""Probability and odds expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.numeric import clamp
from gridcast.functions.text import col_of

SPREAD_SCALE = 6.0  # points of spread per unit of log-odds in the spread fallback


def american_to_prob(odds: Column | str) -> Column:
    """Implied probability of American odds; null for 0 or null odds."""
    o = col_of(odds)
    return (F.when(o < 0, -o / (100.0 - o))
             .when(o > 0, 100.0 / (o + 100.0))
             .otherwise(F.lit(None).cast("double")))


def devig(imp_home: Column | str, imp_away: Column | str) -> Column:
    """Home share of the two implied probabilities (null unless both exist)."""
    h, a = col_of(imp_home), col_of(imp_away)
    return F.when(h.isNotNull() & a.isNotNull(), F.try_divide(h, h + a))


def moneyline_prob(home_ml: Column | str, away_ml: Column | str) -> Column:
    return devig(american_to_prob(home_ml), american_to_prob(away_ml))


def spread_prob(spread: Column | str) -> Column:
    """Home win probability implied by a home spread (negative = home favoured)."""
    return 1.0 / (1.0 + F.exp(col_of(spread) / SPREAD_SCALE))


def sigmoid(x: Column | str) -> Column:
    return 1.0 / (1.0 + F.exp(-col_of(x)))


def logit(p: Column | str, eps: float = 1e-9) -> Column:
    q = clamp(p, eps, 1.0 - eps)
    return F.log(q / (1.0 - q))


def log_loss_term(y: Column | str, p: Column | str, eps: float = 1e-7) -> Column:
    """Per-row log loss with p clipped to [eps, 1 - eps]."""
    q = clamp(p, eps, 1.0 - eps)
    y = col_of(y)
    return -(y * F.log(q) + (1.0 - y) * F.log(1.0 - q))
