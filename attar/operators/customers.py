"""Who comes back, and which customers matter most."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.functions import money_sum, r2
from attar.operators.quantiles import values_at
from attar.operators.sales import CUSTOMER_PURCHASES_SQL, with_order_day
from attar.operators.sql_snippets import day_first, money


def active_months(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per known customer and calendar month with valid order rows: the revenue."""
    return (with_order_day(orders).withColumn("month", F.trunc("order_day", "month")).where("month is not null")
            .join(shoppers.select("customer_id"), "customer_id", "left_semi")
            .join(catalog.select("product_id", "unit_price"), "product_id", "left")
            .groupBy("customer_id", "month").agg(money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue")))


def customer_retention(active: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers, how many of them bought, and their revenue.

    ``active`` is :func:`active_months`. Months in which none of them bought are there too.
    """
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    months = (active.join(first, "customer_id").groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("active"), money_sum("revenue").alias("revenue")))
    # One row a month of first purchase: the calendar from there to the newest month.
    newest = active.agg(F.max("month").alias("newest"))
    cohorts = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers")).join(F.broadcast(newest))
    since = F.posexplode(F.expr("sequence(cohort, newest, interval 1 month)")).alias("months_since", "month")
    found = F.coalesce("active", F.lit(0))
    return (cohorts.select("cohort", "customers", since).join(months, ["cohort", "month"], "left")
            .select("cohort", "months_since", "customers", found.alias("active"), (found * 100 / F.col("customers")).alias("share"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


CUSTOMER_RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, CAST(date_trunc('month', {day_first('order_date')}) AS DATE) AS month, quantity * unit_price AS amount
           FROM shop_orders LEFT JOIN catalog USING (product_id)
           WHERE {day_first('order_date')} IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)),
f AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
c AS (SELECT cohort, count(*) AS customers FROM f GROUP BY cohort),
g AS (SELECT cohort, customers, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS months_since FROM c),
m AS (SELECT cohort, date_diff('month', cohort, month) AS months_since, count(DISTINCT customer_id) AS active, {money('amount')} AS revenue
      FROM o JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort, CAST(months_since AS INTEGER) AS months_since, CAST(customers AS BIGINT) AS customers, CAST(coalesce(active, 0) AS BIGINT) AS active,
       100.0 * coalesce(active, 0) / customers AS share, coalesce(revenue, 0.0) AS revenue
FROM g LEFT JOIN m USING (cohort, months_since)
"""

CLASSES = 5


def _score(buyers: DataFrame, n: int, value: Column) -> Column:
    """1 to 5 by the share of customers with a lower value.

    A customer has at least r others below if its value exceeds the r-th smallest, so
    four such values decide all scores and no task has to rank every customer.
    """
    values = buyers.select(value.cast("double").alias("value"))
    ranks = [math.ceil(n * i / CLASSES) - 1 for i in range(1, CLASSES)]
    bounds = [values_at(values, n, r, r)[0] for r in ranks] if n else []
    return sum([(value.cast("double") > F.lit(b)).cast("int") for b in bounds], F.lit(1))


def customer_segments(purchases: DataFrame) -> DataFrame:
    """Per customer with orders: scores from 1 to 5 for how recently, how often and for how much they bought.

    ``purchases`` is :func:`attar.operators.sales.customer_purchases`. Equal values get equal scores.
    """
    buyers = purchases.where("orders > 0").withColumn("revenue", r2("revenue"))
    n = buyers.count()
    recency = F.coalesce(F.unix_date("last_order"), F.lit(-2**31))  # no valid date is lowest
    scores = {"recency_score": recency, "frequency_score": F.col("orders"), "value_score": F.col("revenue")}
    return (buyers.select("customer_id", "last_order", "orders", "revenue", *[_score(buyers, n, v).alias(name) for name, v in scores.items()])
            .withColumn("segment", F.concat(*[F.col(name).cast("string") for name in scores])))


CUSTOMER_SEGMENTS_SQL = f"""
WITH p AS (SELECT customer_id, last_order, orders, round_even(revenue * 100.0, 0) / 100.0 AS revenue FROM ({CUSTOMER_PURCHASES_SQL}) WHERE orders > 0),
s AS (SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS value_score FROM p)
SELECT *, concat(recency_score, frequency_score, value_score) AS segment FROM s
"""
