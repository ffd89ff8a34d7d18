"""Small hand-built shop tables with hand-derived expected results."""

from __future__ import annotations

from attar.sources.tables import SCHEMAS


def shop_frames(spark):
    """Three products, four orders in July and August 2025, three customers."""
    catalog = spark.createDataFrame([
        ("P1", "Prod1", "B", "S", 40.0, "TypeA", 15),
        ("P2", "Prod2", "B", "S", 60.0, "TypeA", 8),
        ("P3", "Prod3", "C", "M", 90.0, "TypeB", 70),
    ], SCHEMAS["catalog"])
    base = ("Retail", "Mobile Money", "Delivery", "Completed")
    orders = spark.createDataFrame([
        ("O1", "01/07/2025", *base, "C1", "P1", 5),
        ("O2", "10/07/2025", *base, "C2", "P1", 3),
        ("O3", "25/07/2025", *base, "C1", "P2", 7),
        ("O4", "05/08/2025", *base, "C3", "P2", 4),
    ], SCHEMAS["shop_orders"])
    shoppers = spark.createDataFrame([
        ("C1", "Cust1", "X", "R1", "City1"),
        ("C2", "Cust2", "X", "R1", "City2"),
        ("C3", "Cust3", "Y", "R2", "City3"),
    ], SCHEMAS["shoppers"])
    return catalog, orders, shoppers
