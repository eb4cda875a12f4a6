"""Percentiles ranked over all partitions equal the sorted-list definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.panel import exact_percentiles
from gridcast.plans import market_jobs


def test_percentiles_equal_numpy(spark):
    values = [float(x) for x in np.random.default_rng(4).integers(0, 90, 501)]
    frame = spark.createDataFrame([(x,) for x in [*values, None]], "x double").repartition(6)
    shares = [0.0, 0.01, 0.5, 0.99, 1.0]
    n, found = exact_percentiles(frame, F.col("x"), shares)
    assert n == 501 and found == pytest.approx(list(np.quantile(values, shares)))
    assert exact_percentiles(frame.where("x is null"), F.col("x"), [0.5]) == (0, [None])


def test_caps_bound_the_log_odds(spark, odd):
    rows = market_jobs.capped_logits(spark, odd).collect()
    assert rows and all(2.5 <= r.cap_model <= 8 and 2.5 <= r.cap_market <= 8 for r in rows)
    assert all(r.z_model is None or abs(r.z_model) <= r.cap_model for r in rows)
    assert all(r.z_market is None or abs(r.z_market) <= r.cap_market for r in rows)
