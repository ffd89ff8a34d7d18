"""Price and profit models that later sessions answer from without fitting again."""

from __future__ import annotations

import tempfile

import pytest

from attar.operators import models as M
from attar.plans import models, planning
from attar.session import OUTPUT_DIR_CONF
from attar.sources.tables import ShopTables


@pytest.fixture(scope="module")
def saved(spark):
    """Price models trained once and found again by every job that needs them."""
    spark.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="attar-test-models-"))
    yield
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_requests_are_answered_from_the_folder_alone(spark, sf0001, saved, monkeypatch):
    first = {r.request_id: tuple(r) for r in models.answer_price_requests(spark, sf0001).collect()}
    monkeypatch.setattr(models, "_fit_all", None)  # fitting again would fail
    other = spark.newSession()
    other.conf.set(OUTPUT_DIR_CONF, spark.conf.get(OUTPUT_DIR_CONF))
    assert {r.request_id: tuple(r) for r in models.answer_price_requests(other, sf0001).collect()} == first

    requests = ShopTables(spark, sf0001).price_requests.collect()
    scored = {r.request_id: r for r in models.score_order_prices(spark, sf0001).collect()}
    quotes = {r.request_id: r for r in planning.price_quotes(spark, sf0001).collect()}
    prices = {r.product_id: r.unit_price for r in ShopTables(spark, sf0001).catalog.collect()}
    assert len(first) == len(requests)
    for r in requests:
        i = r.request_id
        if r.product_id in prices:
            expected = ("ok", "model", prices[r.product_id], scored[i].prediction, None)
        elif r.product_id:
            expected = ("unknown_product", "model", None, None, None)
        elif r.product_type:
            expected = ("ok", "type_mean", quotes[i].unit_price, quotes[i].total, quotes[i].margin)
        else:
            expected = ("no_product", None, None, None, None)
        assert first[i][1:] == expected


def test_shop_profit_model_is_no_worse_than_the_mean(spark, sf001):
    rows = models.train_shop_profit_model(spark, sf001).collect()
    actual = [r.profit_per_order for r in rows]
    mean = sum(actual) / len(actual)
    assert None not in [r.predicted_profit for r in rows]
    assert sum((r.predicted_profit - a) ** 2 for r, a in zip(rows, actual)) <= sum((mean - a) ** 2 for a in actual)


def test_shop_features_of_a_small_shop(spark):
    from attar.sources.tables import SCHEMAS
    base = ("Retail", "Cash", "Delivery", "Done")
    orders = spark.createDataFrame([("O1", "1/7/2025", *base, "C1", "P1", 500), ("O2", "2/7/2025", *base, "C1", "P1", 100), ("O3", "3/7/2025", *base, "C2", "P2", 10),
                                    ("O4", "4/7/2025", *base, None, "P9", 7), ("O5", "n/a", *base, "C1", "P1", 9)], SCHEMAS["shop_orders"])
    catalog = spark.createDataFrame([("P1", "a", "b", "5", 20.0, "Oil", 1), ("P2", "a", "b", "5", 40.0, "Oil", 1)], SCHEMAS["catalog"])
    shoppers = spark.createDataFrame([("C1", "n", "X", "R", "T"), ("C2", "n", "X", "R", "T")], SCHEMAS["shoppers"])
    found = {r.region: tuple(r)[2:] for r in M.shop_profit_features(orders, catalog, shoppers).collect()}
    revenue = 600 * 20 + 10 * 40
    assert found["R"] == pytest.approx((revenue / 3, 3, 2, 1.5, 30.0, (0.6 * revenue - 5000) / 3))
    assert found[None] == (0.0, 1, 0, 0.0, None, -5000.0)
