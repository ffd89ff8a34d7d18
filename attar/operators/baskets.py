"""Which products customers buy together."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.operators.sales import with_order_day
from attar.operators.sql_snippets import day_first
from attar.session import checkpoint_root

#: Groups of products: at least so many, for parallel work, and more once a group has this many basket items.
LEAST_GROUPS, GROUP_ITEMS = 8, 8_000_000
#: Pairs that a task counts at once; with up to 2**24 products a group, their sort keys fit 63 bits.
PAIRS = 1 << 20


def basket_items(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """The different known products that a customer bought on a day: one basket for each customer and valid date."""
    return (with_order_day(orders).where("order_day is not null and customer_id is not null")
            .join(catalog.select("product_id"), "product_id", "left_semi")
            .select("customer_id", "order_day", "product_id").distinct())


def products_bought_together(items: DataFrame, partners: int = 10) -> DataFrame:
    """Per product, the ``partners`` products that share the most baskets with it; ties go to the smaller id.

    ``items`` is :func:`basket_items`. The pairs of a large basket, such as the
    walk-in customer's of a day, would be far more rows than the orders. So
    products are dealt into groups, and each two groups meet in one task with all
    baskets that they share. It counts their pairs in full and returns only the best.
    """
    checkpoint_root(items.sparkSession)
    numbered = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
                .orderBy("product_id").withColumn("product", F.monotonically_increasing_id()).checkpoint())  # numbers in the order of the ids
    baskets = (items.join(numbered, "product_id").groupBy("customer_id", "order_day").agg(F.collect_list("product").alias("products"))
               .where(F.size("products") > 1).select("products").checkpoint())
    size = baskets.agg(F.coalesce(F.sum(F.size("products")), F.lit(0))).first()[0]
    groups = max(LEAST_GROUPS, math.ceil(size / GROUP_ITEMS))
    best = (baskets.mapInArrow(lambda b: _deal(b, groups), "first int, second int, product array<long>, size array<int>")
            .groupBy("first", "second").applyInArrow(lambda t: _best_partners(t, groups, partners), "product long, partner long, together long"))
    order = Window.partitionBy("product").orderBy(F.desc("together"), "partner")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)
    names = numbered.select(F.col("product").alias("partner"), F.col("product_id").alias("partner_id"))
    return (ranked.join(numbered, "product").join(names, "partner")
            .select("product_id", "rank", "partner_id", "together", "baskets", (100 * F.col("together") / F.col("baskets")).alias("share")))


def _deal(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """For each two groups, the baskets with products of both (or two of the same), cut down to these groups."""
    for batch in batches:
        lists = batch.column("products")
        product, basket = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        group = product % groups
        held = [np.bincount(basket[group == g], minlength=len(lists)) for g in range(groups)]
        for first in range(groups):
            for second in range(first, groups):
                shared = held[first] > 1 if first == second else (held[first] > 0) & (held[second] > 0)
                kept = ((group == first) | (group == second)) & shared[basket]
                if kept.any():
                    sizes = np.bincount(basket[kept], minlength=len(lists))
                    yield pa.record_batch({"first": pa.array([first], pa.int32()), "second": pa.array([second], pa.int32()),
                                           "product": pa.array([product[kept]], pa.list_(pa.int64())),
                                           "size": pa.array([sizes[sizes > 0].astype(np.int32)], pa.list_(pa.int32()))})


def _best_partners(table: pa.Table, groups: int, partners: int) -> pa.Table:
    """The best partners that products of two groups have in the other group."""
    product = pc.list_flatten(table["product"]).to_numpy()
    size = pc.list_flatten(table["size"]).to_numpy()
    basket = np.repeat(np.arange(len(size)), size)
    first, second = table["first"][0].as_py(), table["second"][0].as_py()
    sides = [(product[product % groups == g], basket[product % groups == g]) for g in (first, second)]
    found = [r for a, b in ([sides, sides[::-1]] if first != second else [sides]) for r in _count_pairs(*a, *b, len(size), partners)]
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(columns, names=["product", "partner", "together"])


def _count_pairs(product: np.ndarray, basket: np.ndarray, other: np.ndarray, other_basket: np.ndarray, baskets: int,
                 partners: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Product, partner and number of shared baskets for the best partners among ``other``, whose baskets ascend."""
    names, other = np.unique(other, return_inverse=True)
    lengths = np.bincount(other_basket, minlength=baskets)
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(product, kind="stable")
    product, basket = product[order], basket[order]
    starts = np.flatnonzero(np.concatenate([[True], product[1:] != product[:-1]]))  # of each product's baskets
    met = np.concatenate([[0], np.cumsum(lengths[basket])])  # products met before each row
    ends = np.append(starts, len(product))
    at = 0
    while at < len(starts):
        # As many products as meet PAIRS others in all, or a single one.
        to = max(at + 1, int(np.searchsorted(met[ends], met[ends[at]] + PAIRS, side="right")) - 1)
        rows = slice(ends[at], ends[to])
        own = np.repeat(np.arange(to - at), np.diff(ends[at:to + 1]))
        times = lengths[basket[rows]]
        place = np.repeat(begins[basket[rows]] - (met[:-1][rows] - met[ends[at]]), times) + np.arange(times.sum())
        pairs = np.repeat(own, times) * len(names) + other[place]
        if (to - at) * len(names) <= 4 * len(pairs):
            counts = np.bincount(pairs)
            pairs = np.flatnonzero(counts)
            counts = counts[pairs]
        else:
            pairs, counts = np.unique(pairs, return_counts=True)
        own, partner = np.divmod(pairs, len(names))
        differ = product[starts[at + own]] != names[partner]
        own, partner, counts = own[differ], partner[differ], counts[differ]
        if len(own):
            # One number a pair, which sorts by product, then by falling count, then by partner.
            most = int(counts.max()) + 1
            ranked = np.sort((own * most + (most - 1 - counts)) * len(names) + partner)
            left, partner = np.divmod(ranked, len(names))
            own, less = np.divmod(left, most)
            new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            best = np.arange(len(own)) - np.repeat(new, np.diff(np.append(new, len(own)))) < partners
            yield product[starts[at + own[best]]], names[partner[best]], most - 1 - less[best]
        at = to


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT customer_id, {day_first('order_date')} AS day, product_id FROM shop_orders
           WHERE customer_id IS NOT NULL AND {day_first('order_date')} IS NOT NULL AND product_id IN (SELECT product_id FROM catalog)),
b AS (SELECT product_id, count(*) AS baskets FROM i GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS together
      FROM i x JOIN i y ON x.customer_id = y.customer_id AND x.day = y.day AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id) AS INTEGER) AS rank FROM p)
SELECT product_id, rank, partner_id, together, baskets, 100.0 * together / baskets AS share
FROM r JOIN b USING (product_id) WHERE rank <= 10
"""
