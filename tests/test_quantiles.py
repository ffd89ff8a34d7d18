"""Exact quantiles equal numpy's, by whichever route a column takes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from attar.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.751, 1.0]


@pytest.mark.parametrize("few", [100_000, 40])
def test_equal_numpy(spark, few):
    rng = random.Random(7)
    # Many different values, a third of the rows on one value, and few values with nulls between them.
    rows = [(rng.gauss(0, 1e6), 5.0 if i % 3 == 0 else rng.random() * 10, None if i % 4 else float(i % 8)) for i in range(6001)]
    df = spark.createDataFrame(rows, "wide double, hot double, sparse double").repartition(5)
    found = exact_quantiles(df, {c: F.col(c) for c in df.columns}, SHARES, few)
    for i, name in enumerate(df.columns):
        assert found[name] == pytest.approx(np.quantile([r[i] for r in rows if r[i] is not None], SHARES).tolist(), rel=1e-12)


def test_column_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, {"x": F.col("x")}, [0.5]) == {"x": None}
    assert exact_quantiles(df.limit(0), {"x": F.col("x")}, [0.5]) == {"x": None}
