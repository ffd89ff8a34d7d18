"""attar: retail sales and inventory analytics on Apache Spark.

The package turns a perfume shop's tables (catalog, customers, one-product order
rows and a wide sales ledger) into business KPIs, sales reports, demand and
profit forecasts, restock advice, profit plans, price quotes, data-quality
reports and price / profit models. Every analysis is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job and nothing is
pulled to the driver.

Layout:
    sources/    table schemas, loaders, CSV upload ingestion and sinks
    functions/  column-expression helpers (rounding, guarded division, dates)
    operators/  the analyses, one module per business area
    streaming/  Structured Streaming versions of the live dashboards
    plans/      ready-to-run jobs taking (spark, table_root)
"""

__version__ = "0.1.0"
