"""Baskets on hand-made order rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa

from attar.operators import baskets


def test_partners_by_shared_baskets(spark):
    orders = spark.createDataFrame([
        ("1/2/2024", "c1", "a"), ("01/02/2024", "c1", "b"), ("1/2/2024", "c1", "b"),  # one basket; b counts once
        ("2/2/2024", "c1", "a"), ("2/2/2024", "c1", "b"), ("2/2/2024", "c1", "c"), ("2/2/2024", "c1", "unknown"),
        ("2/2/2024", "c2", "a"), ("2/2/2024", "c2", "d"),
        ("2/2/2024", None, "a"), ("2/2/2024", None, "d"), ("31/2/2024", "c3", "a"), ("31/2/2024", "c3", "d"), (None, "c3", "d"), ("3/2/2024", "c3", "e"), ("3/2/2024", "c3", None),
    ], "order_date string, customer_id string, product_id string")
    catalog = spark.createDataFrame([(p,) for p in "abcde"], "product_id string")
    items = baskets.basket_items(orders, catalog)
    found = sorted(tuple(r) for r in baskets.products_bought_together(items, partners=2).collect())
    assert found == [("a", 1, "b", 2, 3, 200 / 3), ("a", 2, "c", 1, 3, 100 / 3), ("b", 1, "a", 2, 2, 100.0), ("b", 2, "c", 1, 2, 50.0),
                     ("c", 1, "a", 1, 1, 100.0), ("c", 2, "b", 1, 1, 100.0), ("d", 1, "a", 1, 1, 100.0)]
    assert baskets.products_bought_together(items.limit(0)).count() == 0


def test_pairs_of_large_baskets_stay_within_tasks(spark, monkeypatch):
    """A basket of 300 products has 44,850 pairs; only the best partners of each product leave a task."""
    monkeypatch.setattr(baskets, "PAIRS", 2_000)
    rng = random.Random(4)
    held = [("walk-in", day, [f"p{n}" for n in range(300) if rng.random() < 1.2 - n / 300]) for day in range(6)]
    held += [(f"c{n}", 1, [f"p{i}" for i in rng.sample(range(300), rng.randint(1, 4))]) for n in range(300)]
    items = spark.createDataFrame([(c, d, p) for c, d, products in held for p in products], "customer_id string, order_day int, product_id string")
    together = defaultdict(Counter)
    for _, _, products in held:
        for p in products:
            together[p].update(products)
    expected = sorted((p, rank, q, n, c[p]) for p, c in together.items()
                      for rank, (q, n) in enumerate(sorted(((q, n) for q, n in c.items() if q != p), key=lambda x: (-x[1], x[0]))[:10], 1))
    best = baskets._best_partners(pa.table({"first": pa.array([0], pa.int32()), "second": pa.array([0], pa.int32()),
                                           "product": [list(range(300)) * 2], "size": pa.array([[300, 300]], pa.list_(pa.int32()))}), 1, 10)
    assert best.num_rows == 3_000
    assert sorted(tuple(r)[:5] for r in baskets.products_bought_together(items).collect()) == expected
