"""Fitted steps: imputation and scaling, logistic and ridge fits, temperatures, splits.

Fits run as MLlib jobs or single aggregates over the cluster; only the fitted
constants (a handful of numbers per model) come back to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.probability import log_loss_term, sigmoid
from gridcast.operators.panel import ordinal

TIGHT = {"tol": 1e-12, "maxIter": 500}


@dataclass
class ImputeScaleModel:
    """Training means (fill values) and scales of numeric columns."""
    means: dict[str, float]
    scales: dict[str, float]

    def columns(self, suffix: str = "") -> list[Column]:
        out = []
        for c, m in self.means.items():
            s = self.scales[c]
            out.append(((F.coalesce(F.col(c).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(s))
                       .alias(f"{c}{suffix}"))
        return out

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        cols = set(self.means)
        keep = [c for c in df.columns if suffix or c not in cols]
        return df.select(*keep, *self.columns(suffix))

    def to_frame(self, spark):
        return spark.createDataFrame(
            [(c, float(self.means[c]), float(self.scales[c])) for c in self.means],
            "column string, mean double, scale double")

    def save(self, spark, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)


def fit_impute_scale(train: DataFrame, cols: list[str]) -> ImputeScaleModel:
    """Fill value = training mean (0 when all null); scale = population deviation
    of the filled column (1 when 0).

    Filling k of n values with their mean leaves the sum of squares unchanged,
    so the filled variance is ``var_pop(non-null) * k / n``: one aggregate pass.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}"), F.count(x).alias(f"k{i}")]
    row = train.agg(*aggs).first()
    n = row["_n"] or 0
    means, scales = {}, {}
    for i, c in enumerate(cols):
        m = row[f"m{i}"]
        m = 0.0 if m is None else float(m)
        k = row[f"k{i}"] or 0
        var = (row[f"v{i}"] or 0.0) * (k / n if n else 0.0)
        s = math.sqrt(var) if var and var > 0 else 0.0
        # merging partial variances leaves a rounding error on constant columns
        means[c], scales[c] = m, (s if s > 1e-12 * max(1.0, abs(m)) else 1.0)
    return ImputeScaleModel(means, scales)


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 1.0).alias("pos"),
                 F.count_if(F.col(label) == 0.0).alias("neg")).first()
    return int(row["pos"] or 0), int(row["neg"] or 0)


def fit_logistic(df: DataFrame, cols: list[str], label: str, l2_total: float = 0.0,
                 intercept: bool = True) -> tuple[list[float], float]:
    """Minimise sum of log losses + l2_total * ||w||^2 / 2 (intercept unpenalised).

    MLlib minimises the mean loss + regParam * ||w||^2 / 2, so
    regParam = l2_total / n.  Features are used as given (no standardisation).
    """
    n = df.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, fitIntercept=intercept,
                            regParam=(l2_total / n) if n else 0.0, elasticNetParam=0.0,
                            standardization=False, family="binomial", **TIGHT)
    model = lr.fit(assemble(df, cols))
    return [float(v) for v in model.coefficients], float(model.intercept)


def mean_log_loss(df: DataFrame, y: str, logit: Column, eps: float = 0.0) -> float | None:
    p = sigmoid(logit)
    term = log_loss_term(F.col(y), p, eps) if eps else -(
        F.col(y) * F.log(p) + (1 - F.col(y)) * F.log(1 - p))
    return df.agg(F.avg(term)).first()[0]


def fit_temperature(df: DataFrame, z: str, y: str) -> dict:
    """T = 1/beta where beta minimises the mean log loss of sigmoid(beta * z)."""
    d = df.where(F.col(z).isNotNull() & F.col(y).isNotNull())
    pos, neg = class_counts(d, y)
    n = pos + neg
    if pos == 0 or neg == 0:
        return {"temperature": None, "log_loss": None, "n_rows": n, "beta": None}
    (beta,), _ = fit_logistic(d, [z], y, 0.0, intercept=False)
    loss = mean_log_loss(d, y, F.col(z) * beta)
    return {"temperature": (1.0 / beta) if beta > 0 else None, "log_loss": loss,
            "n_rows": n, "beta": beta}


def fit_temperature_bounded(df: DataFrame, z: str, y: str, t_min: float = 0.9,
                            t_max: float = 2.0) -> dict:
    """Temperature clamped to [t_min, t_max], kept at 1 unless it lowers log loss."""
    d = df.where(F.col(z).isNotNull() & F.col(y).isNotNull())
    fit = fit_temperature(d, z, y)
    t = fit["temperature"]
    pos, neg = class_counts(d, y) if t is not None else (0, 0)
    if t is None or pos == 0 or neg == 0:
        return {"temperature": 1.0, "n_rows": fit["n_rows"]}
    t0 = min(max(t, t_min), t_max)
    row = d.agg(F.avg(-(F.col(y) * F.log(sigmoid(F.col(z) / t0))
                        + (1 - F.col(y)) * F.log(1 - sigmoid(F.col(z) / t0)))).alias("a"),
                F.avg(-(F.col(y) * F.log(sigmoid(F.col(z)))
                        + (1 - F.col(y)) * F.log(1 - sigmoid(F.col(z))))).alias("b")).first()
    return {"temperature": t0 if row["a"] < row["b"] else 1.0, "n_rows": fit["n_rows"]}


def fit_ridge(df: DataFrame, cols: list[str], label: str, alpha: float) -> tuple[list[float], float]:
    """Minimise RSS + alpha * ||w||^2 with an unpenalised intercept.

    MLlib's normal-equation solver standardises the label internally, which
    rescales the penalty by the label's deviation: regParam = alpha * sd(y) / n.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = row["n"], row["sd"] or 0.0
    if sd == 0:
        mean = df.agg(F.avg(label)).first()[0] or 0.0
        return [0.0] * len(cols), float(mean)
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                          regParam=alpha * sd / n, elasticNetParam=0.0, standardization=False)
    model = lr.fit(assemble(df, cols))
    return [float(v) for v in model.coefficients], float(model.intercept)


def stratified_holdout(df: DataFrame, label: str, key: str, fraction: float,
                       seed: int = 42, out: str = "in_holdout") -> DataFrame:
    """Exactly floor(fraction * n_c + 0.5) rows of each class are held out.

    Rows are ranked within their class by a seeded hash of the key (a
    distributed ordinal), so the split depends only on the key and the seed.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    ranked = ordinal(df.withColumn("_h", h), [label], ["_h", key], "_rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    take = F.floor(F.col("_nc") * fraction + 0.5)
    return (ranked.join(sizes, label, "left")
                  .withColumn(out, F.col("_rank") <= take)
                  .drop("_h", "_rank", "_nc"))
