"""Model checks: least squares against numpy, stable splits, trees beat the mean, exact round trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from attar.operators import features, models as M, profiling
from attar.plans import models as jobs
from attar.sources.tables import ShopTables
from tests.conftest import data_dir


def _clean(spark, scale="sf0.001"):
    return profiling.clean_ledger(ShopTables(spark, data_dir(scale)).ledger)


def test_price_linear_matches_numpy(spark):
    data = M.price_data(_clean(spark))
    model = M.fit_price_linear(data)
    names = data.spec.names
    exprs = data.feature_exprs
    train = data.train.select(*[exprs[n].alias(f"x{i}") for i, n in enumerate(names)], M.LABEL).toPandas()
    x = train[[f"x{i}" for i in range(len(names))]].to_numpy(dtype=float)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1.0), 0.0)
    a = np.column_stack([np.ones(len(z)), z])
    beta = np.linalg.lstsq(a, train[M.LABEL].to_numpy(dtype=float), rcond=None)[0]
    scored = M.price_linear_scores(data, model).where("split = 'train'").toPandas()
    allx = data.train.select(*M.ROW_ID, *[exprs[n].alias(f"x{i}") for i, n in enumerate(names)]).toPandas()
    merged = scored.merge(allx, on=M.ROW_ID)
    xz = merged[[f"x{i}" for i in range(len(names))]].to_numpy(dtype=float)
    zz = np.where(sd > 0, (xz - mu) / np.where(sd > 0, sd, 1.0), 0.0)
    want = np.column_stack([np.ones(len(zz)), zz]) @ beta
    assert np.allclose(merged["prediction"].to_numpy(), want, rtol=1e-6, atol=1e-4)


def test_split_is_stable_and_near_share(spark):
    ledger = ShopTables(spark, data_dir("sf0.01")).ledger.select(*features.ROW_ID)
    a = features.train_test_split(ledger)
    b = features.train_test_split(ledger.repartition(7).orderBy(F.rand(3)))
    joined = a.join(b.withColumnRenamed("split", "split_b"), features.ROW_ID)
    assert joined.where("split <> split_b").count() == 0
    share = a.where("split = 'test'").count() / a.count()
    assert a.count() >= 10000 and abs(share - 0.2) <= 0.01


def test_trees_beat_the_mean_and_models_round_trip(spark):
    root = data_dir("sf0.001")
    metrics = {r.model: r for r in jobs.regression_metrics(spark, root).collect()}
    assert metrics["tree"].r2 > 0 and metrics["forest"].r2 > 0
    board = jobs.model_leaderboard(spark, root).collect()
    assert [r.rank for r in sorted(board, key=lambda r: r.rank)] == [1, 2, 3]
    assert sum(r.best for r in board) == 1
    trip = {r.artifact: r for r in jobs.model_roundtrip(spark, root).collect()}
    assert set(trip) == {"price_linear", "price_tree", "price_forest", "profit_linear", "baseline", "scenarios"}
    assert all(r.identical for r in trip.values())


def test_score_order_prices(spark):
    root = data_dir("sf0.001")
    t = ShopTables(spark, root)
    scored = jobs.score_order_prices(spark, root)
    known = t.price_requests.join(t.catalog.select("product_id"), "product_id", "left_semi").count()
    assert scored.count() == t.price_requests.count()
    assert scored.where("status = 'ok' AND prediction IS NOT NULL").count() == known
    assert scored.where("status = 'unknown_product' AND prediction IS NULL").count() == t.price_requests.count() - known


def test_score_product_prices_fills_defaults(spark):
    from pyspark.ml.regression import LinearRegression
    # Made-up training rows: price = 10 + 2 * stock_level, other features at their defaults.
    train = spark.createDataFrame([(float(s), 10.0 + 2.0 * s) for s in range(0, 200, 7)],
                                  "stock_level double, unit_price double")
    model = LinearRegression(featuresCol="features", labelCol="unit_price", regParam=0.0).fit(
        M.product_price_features(train))
    products = spark.createDataFrame([("A", 50.0), ("B", None)], "product_id string, stock_level double")
    got = {r.product_id: r for r in M.score_product_prices(products, model).collect()}
    assert abs(got["A"].prediction - 110.0) < 1e-6
    assert got["B"].stock_level == 100.0 and abs(got["B"].prediction - 210.0) < 1e-6
    assert (got["B"].demand_score, got["B"].category_encoded, got["B"].cost) == (50.0, 0.0, 0.0)
