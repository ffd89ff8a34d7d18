"""Price quotes from the catalog's mean price per product type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.functions import r2

# Price multiplier per customer segment (matched after lower-casing), and the
# quoted margin percent per segment (matched exactly).
SEGMENT_MULTIPLIERS = {"premium": 1.15, "budget": 0.9}
SEGMENT_MARGINS = {"premium": 35, "regular": 30}
DEFAULT_MULTIPLIER = 1.0
DEFAULT_MARGIN = 25


def price_quotes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request: unit price (type mean x segment multiplier), total and margin percent.

    The type means are one row per distinct lower-cased type, so the join is as
    small as the set of type spellings; the global mean is one row.
    """
    by_type = (catalog.where(F.col("type").isNotNull())
               .groupBy(F.lower("type").alias("_type")).agg(F.avg("unit_price").alias("_type_mean")))
    overall = catalog.agg(F.avg("unit_price").alias("_all_mean"))
    seg = F.lower("segment")
    mult = F.coalesce(*[F.when(seg == k, F.lit(v)) for k, v in SEGMENT_MULTIPLIERS.items()], F.lit(DEFAULT_MULTIPLIER))
    margin = F.coalesce(*[F.when(F.col("segment") == k, F.lit(v)) for k, v in SEGMENT_MARGINS.items()],
                        F.lit(DEFAULT_MARGIN))
    mean = F.coalesce("_type_mean", "_all_mean", F.lit(0.0))
    unit = r2(mean * mult)
    qty = F.coalesce(F.col("quantity"), F.lit(1)).cast("long")
    base = (requests.withColumn("_type", F.lower("product_type"))
            .join(by_type, "_type", "left").crossJoin(F.broadcast(overall)))  # one row
    quoted = base.select("request_id", unit.alias("unit_price"), qty.alias("quantity"),
                         margin.cast("int").alias("margin"))
    return quoted.select("request_id", "unit_price", "quantity",
                         r2(F.col("unit_price") * F.col("quantity")).alias("total"), "margin")


PRICE_QUOTES_SQL = """
WITH t AS (SELECT lower(type) AS lt, avg(unit_price) AS m FROM catalog WHERE type IS NOT NULL GROUP BY 1),
a AS (SELECT avg(unit_price) AS m FROM catalog),
q AS (SELECT r.request_id, coalesce(r.quantity, 1) AS quantity,
             round_even(coalesce(t.m, a.m, 0.0) * CASE lower(r.segment) WHEN 'premium' THEN 1.15
                                                    WHEN 'budget' THEN 0.9 ELSE 1.0 END * 100.0, 0) / 100.0 AS unit_price,
             CASE r.segment WHEN 'premium' THEN 35 WHEN 'regular' THEN 30 ELSE 25 END AS margin
      FROM price_requests r LEFT JOIN t ON lower(r.product_type) = t.lt CROSS JOIN a)
SELECT request_id, unit_price, CAST(quantity AS BIGINT) AS quantity,
       round_even(unit_price * quantity * 100.0, 0) / 100.0 AS total, CAST(margin AS INTEGER) AS margin
FROM q
"""
