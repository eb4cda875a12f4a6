"""Forecast evaluation: proper scores, exact AUC, regression errors, reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numeric import clamp
from gridcast.functions.probability import log_loss_term
from gridcast.operators.panel import prefix_sum


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def classification_metrics(df: DataFrame, groups: list[str], y: str, p: str,
                           eps: float = 1e-7) -> DataFrame:
    """n, log loss (p clipped to [eps, 1 - eps]), Brier score and accuracy at 0.5."""
    yc, pc = F.col(y), F.col(p)
    d = df.where(yc.isNotNull() & finite(pc))
    return d.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(log_loss_term(yc, pc, eps)).alias("log_loss"),
        F.avg((pc - yc) * (pc - yc)).alias("brier"),
        F.avg(F.when((pc >= 0.5) == (yc == 1.0), 1.0).otherwise(0.0)).alias("accuracy"))


def roc_auc(df: DataFrame, groups: list[str], y: str, p: str) -> DataFrame:
    """Exact AUC per group, ties counted as one half; null with a single class.

    Rows are first reduced to one row per distinct score with positive and
    negative counts; the count of negatives below each score is a distributed
    prefix sum, so no group is ever sorted in one task.
    """
    d = df.where(F.col(y).isNotNull() & finite(F.col(p)))
    by_score = d.groupBy(*groups, F.col(p).alias("_s")).agg(
        F.count_if(F.col(y) == 1.0).alias("_pos"), F.count_if(F.col(y) == 0.0).alias("_neg"))
    cum = prefix_sum(by_score, groups, ["_s"], F.col("_neg"), "_neg_le", inclusive=True)
    agg = cum.groupBy(*groups).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_le") - F.col("_neg") + 0.5 * F.col("_neg"))).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*groups, F.col("n_pos").cast("long").alias("n_pos"),
                      F.col("n_neg").cast("long").alias("n_neg"), auc.alias("auc"))


def regression_metrics(df: DataFrame, groups: list[str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """n, then mae_<name> and rmse_<name> for each (prediction, actual) pair."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, (pred, actual) in pairs.items():
        e = F.col(pred) - F.col(actual)
        aggs += [F.avg(F.abs(e)).alias(f"mae_{name}"), F.sqrt(F.avg(e * e)).alias(f"rmse_{name}")]
    return df.groupBy(*groups).agg(*aggs)


def reliability_table(df: DataFrame, y: str, p: str, bins: int = 10) -> DataFrame:
    """Equal-width bins (p = 1 in the top bin): count, mean forecast, observed rate."""
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    return (df.where(F.col(y).isNotNull() & F.col(p).isNotNull())
              .groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"),
                   F.avg(y).alias("obs_rate")))


def skill_vs_market(df: DataFrame, groups: list[str], y: str, p_model: str, p_mkt: str,
                    eps: float = 1e-6) -> DataFrame:
    """Brier and log loss of model, market and base rate; skill and relative efficiency."""
    yc = F.col(y)
    pm, pk = clamp(p_model, eps, 1 - eps), clamp(p_mkt, eps, 1 - eps)
    d = df.where(yc.isNotNull() & F.col(p_model).isNotNull() & F.col(p_mkt).isNotNull())
    agg = d.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(yc).alias("_r"),
        F.avg((pm - yc) * (pm - yc)).alias("brier_model"),
        F.avg((pk - yc) * (pk - yc)).alias("brier_market"),
        F.avg(log_loss_term(yc, pm, 0.0)).alias("logloss_model"),
        F.avg(log_loss_term(yc, pk, 0.0)).alias("logloss_market"),
        F.avg(-(pk * F.log(pk) + (1 - pk) * F.log(1 - pk))).alias("market_entropy"))
    r = F.col("_r")
    q = clamp(r, eps, 1 - eps)
    agg = agg.select("*", (r * (1 - r)).alias("brier_base"),
                     (-(r * F.log(q) + (1 - r) * F.log(1 - q))).alias("logloss_base"))
    bb, bm, bk = F.col("brier_base"), F.col("brier_model"), F.col("brier_market")
    lb, lm, lk = F.col("logloss_base"), F.col("logloss_model"), F.col("logloss_market")
    return agg.select(
        *groups, "n", "brier_model", "brier_market", "brier_base",
        F.when(bb != 0, 1 - bm / bb).alias("bss"),
        F.when(bb > bk, (bb - bm) / (bb - bk)).alias("eff_brier"),
        "logloss_model", "logloss_market", "logloss_base",
        F.when(lb > lk, (lb - lm) / (lb - lk)).alias("eff_logloss"),
        "market_entropy")
