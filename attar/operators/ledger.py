"""Analyses of the wide sales ledger: daily sales, the 30-day profit forecast,
family demand and order-type views.

Money is summed as exact decimals (``money_sum``), so daily totals, and every
forecast built on them, come out the same however the ledger is partitioned
or split into stream batches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attar.functions import first_match, money_sum, r1, r2, safe_div
from attar.operators.common import top_k_ranked
from attar.operators.sql_snippets import money

PROFIT_RATE = 0.6

# Seasonal demand factor for each calendar month, January to December.
SEASONAL_FACTORS = [0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15, 1.20, 1.10, 1.05, 1.25, 1.35]


def daily_sales(ledger: DataFrame, profit_rate: float = PROFIT_RATE, by: tuple[str, ...] = ()) -> DataFrame:
    """Per calendar day with ledger rows: revenue, order rows and profit at a flat rate.

    ``by`` names ledger columns that split the ledger into separate series
    (for example ``("order_type",)``); each series gets its own days.
    """
    return (ledger.where(F.col("order_date").isNotNull())
            .groupBy(*by, F.to_date("order_date").alias("day"))
            .agg(money_sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .withColumn("daily_profit", F.lit(profit_rate) * F.col("revenue")))


DAILY_SALES_SQL = f"""
SELECT CAST(order_date AS DATE) AS day, {money('total_price')} AS revenue, CAST(count(*) AS BIGINT) AS orders,
       0.6 * {money('total_price')} AS daily_profit
FROM ledger WHERE order_date IS NOT NULL GROUP BY 1
"""


def monthly_ledger_sales(daily: DataFrame, profit_rate: float = PROFIT_RATE) -> DataFrame:
    """Per calendar month with ledger rows: revenue, order rows and profit at a flat rate, from :func:`daily_sales`."""
    return (daily.groupBy(F.trunc("day", "month").alias("month"))
            .agg(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"), F.sum("orders").alias("orders"))
            .withColumn("profit", F.lit(profit_rate) * F.col("revenue")))


MONTHLY_LEDGER_SALES_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce({money('total_price')}, 0.0) AS revenue,
       CAST(count(*) AS BIGINT) AS orders, 0.6 * coalesce({money('total_price')}, 0.0) AS profit
FROM ledger WHERE order_date IS NOT NULL GROUP BY 1
"""


def payment_method_mix(ledger: DataFrame) -> DataFrame:
    """Per payment method as stored (missing ones form a group): order rows, revenue and percent of all rows."""
    every = Window.partitionBy(F.lit(1))  # over one row a payment method
    return (ledger.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(money_sum("total_price"), F.lit(0.0)).alias("revenue"))
            .withColumn("share", F.col("orders") * 100 / F.sum("orders").over(every)))


PAYMENT_METHOD_MIX_SQL = f"""
SELECT payment_method, CAST(count(*) AS BIGINT) AS orders, coalesce({money('total_price')}, 0.0) AS revenue,
       100 * count(*) / (SELECT count(*) FROM ledger) AS share
FROM ledger GROUP BY payment_method
"""


def trailing_active_days(daily: DataFrame, days: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """The latest ``days`` days that had orders, indexed from 0 at the oldest kept day.

    With ``by``, per series: a per-series window (one row per series and day, so
    its size follows the calendar, not the order volume) keeps each series'
    latest days.
    """
    if not by:
        kept = daily.orderBy(F.desc("day")).limit(days)
        idx = (F.row_number().over(Window.orderBy("day")) - 1).cast("int")
        return kept.select("day", idx.alias("idx"), "revenue", "orders", "daily_profit")
    newest_first = Window.partitionBy(*by).orderBy(F.desc("day"))
    kept = daily.withColumn("_r", F.row_number().over(newest_first)).where(F.col("_r") <= days)
    idx = (F.row_number().over(Window.partitionBy(*by).orderBy("day")) - 1).cast("int")
    return kept.select(*by, "day", idx.alias("idx"), "revenue", "orders", "daily_profit")


TRAILING_ACTIVE_DAYS_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}), k AS (SELECT * FROM d ORDER BY day DESC LIMIT 30)
SELECT day, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS idx, revenue, orders, daily_profit FROM k
"""


def profit_trend_slope(trailing: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Days kept, least-squares slope of daily profit on the day index, and its direction (a row per series)."""
    slope = F.regr_slope("daily_profit", "idx")
    return (trailing.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("days"), slope.alias("slope"))
            .withColumn("direction", F.when(F.col("slope") > 0, "increasing")
                        .when(F.col("slope").isNotNull(), "decreasing")))


PROFIT_TREND_SLOPE_SQL = f"""
WITH t AS ({TRAILING_ACTIVE_DAYS_SQL})
SELECT CAST(count(*) AS INTEGER) AS days, regr_slope(daily_profit, idx) AS slope,
       CASE WHEN regr_slope(daily_profit, idx) > 0 THEN 'increasing'
            WHEN regr_slope(daily_profit, idx) IS NOT NULL THEN 'decreasing' END AS direction
FROM t
"""


def _counted(trailing: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The kept days with ``_n``, how many their series has (at most 30, so the window is small)."""
    return trailing.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*(by or [F.lit(1)]))))


def _week_means(week: int) -> tuple[Column, Column]:
    """Mean daily profit of the first and of the last ``week`` kept days."""
    p = F.col("daily_profit")
    return F.avg(F.when(F.col("idx") < week, p)), F.avg(F.when(F.col("idx") >= F.col("_n") - week, p))


def _has_velocity(n: Column, first: Column, week: int) -> Column:
    return (F.coalesce(n, F.lit(0)) >= 2 * week) & (first > 0)


def _velocity(ok: Column) -> Column:
    """Percent change from the first mean ``f`` to the last ``l``, 0 where there is none."""
    return F.when(ok, (F.col("l") - F.col("f")) / F.col("f") * 100).otherwise(0.0)


def profit_velocity(trailing: DataFrame, week: int = 7, by: tuple[str, ...] = ()) -> DataFrame:
    """Percent change of mean daily profit from the first to the last ``week`` kept days (a row per series)."""
    first, last = _week_means(week)
    df = _counted(trailing, by).groupBy(*by).agg(F.max("_n").alias("_n"), first.alias("f"), last.alias("l"))
    ok = _has_velocity(F.col("_n"), F.col("f"), week)
    return df.select(*by, F.when(ok, F.col("f")).alias("first_mean"), F.when(ok, F.col("l")).alias("last_mean"),
                     _velocity(ok).alias("velocity"))


PROFIT_VELOCITY_SQL = f"""
WITH t AS ({TRAILING_ACTIVE_DAYS_SQL}), n AS (SELECT count(*) AS n FROM t),
a AS (SELECT (SELECT n FROM n) AS n, avg(daily_profit) FILTER (WHERE idx < 7) AS f,
             avg(daily_profit) FILTER (WHERE idx >= (SELECT n FROM n) - 7) AS l FROM t)
SELECT CASE WHEN n >= 14 AND f > 0 THEN f END AS first_mean, CASE WHEN n >= 14 AND f > 0 THEN l END AS last_mean,
       CASE WHEN n >= 14 AND f > 0 THEN (l - f) / f * 100 ELSE 0.0 END AS velocity
FROM a
"""


def latest_order_day(ledger: DataFrame) -> DataFrame:
    """One row: the latest ledger order date, as a date (``as_of``)."""
    return ledger.agg(F.to_date(F.max("order_date")).alias("as_of"))


def profit_forecast_30d(ledger: DataFrame, as_of: date | None = None, horizon: int = 30,
                        by: tuple[str, ...] = ()) -> DataFrame:
    """Next ``horizon`` days' profit as base + trend + season, with a confidence score.

    Uses the last 30 days that had orders; no row when fewer than two such days.
    ``as_of`` picks the seasonal month and defaults to the latest order date of
    the whole ledger. With ``by``, one forecast per series (leading columns).
    """
    return profit_forecast_of_days(daily_sales(ledger, by=by), None if as_of is None else F.lit(as_of), horizon, by)


def profit_forecast_of_days(daily: DataFrame, as_of: Column | None = None, horizon: int = 30,
                            by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`profit_forecast_30d` from :func:`daily_sales`; ``as_of`` may differ between series."""
    trailing = _counted(trailing_active_days(daily, by=by), by)
    p, week = F.col("daily_profit"), 7
    first, last = _week_means(week)
    stats = trailing.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"), F.stddev_samp(p).alias("sd_p"),
        F.regr_slope(p, F.col("idx")).alias("slope"), F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        first.alias("f"), last.alias("l"))
    # The newest day of any series is the ledger's; there is one row per series here.
    newest = F.max("last_day").over(Window.partitionBy(F.lit(1)))
    stats = stats.withColumn("as_of", newest if as_of is None else as_of.cast("date"))
    m = F.element_at(F.array(*[F.lit(x) for x in SEASONAL_FACTORS]), F.month("as_of"))
    base = F.col("mean_p") * horizon
    trend = F.col("slope") * horizon * 15
    season = base * (F.col("m") - 1)
    clamp = F.least(F.lit(0.95), F.greatest(F.lit(0.5), F.lit(1.0) - F.try_divide(F.col("sd_p"), F.col("mean_p"))))
    confidence = F.when(F.col("mean_p") == 0, F.lit(50.0)).otherwise(r1(F.lit(100.0) * clamp))
    df = (stats.where(F.col("n") >= 2).withColumn("m", m)
          .withColumn("velocity", _velocity(_has_velocity(F.col("n"), F.col("f"), week)))
          .withColumn("base", base).withColumn("trend", trend).withColumn("season", season))
    return df.select(
        *by, r2(F.col("base") + F.col("trend") + F.col("season")).alias("predicted_profit"),
        confidence.alias("confidence"),
        F.when(F.col("slope") > 0, "increasing").otherwise("decreasing").alias("direction"),
        r2("base").alias("base"), r2("trend").alias("trend"), r2("season").alias("season"),
        r2("mean_p").alias("avg_daily_profit"), r2(F.col("revenue") / F.col("orders")).alias("avg_order_value"),
        r1("velocity").alias("velocity"), F.col("m").alias("seasonal_factor"),
        F.col("orders").cast("long").alias("orders"), "first_day", "last_day")


PROFIT_FORECAST_30D_SQL = f"""
WITH t AS ({TRAILING_ACTIVE_DAYS_SQL}),
v AS ({PROFIT_VELOCITY_SQL}),
s AS (SELECT count(*) AS n, avg(daily_profit) AS mp, stddev_samp(daily_profit) AS sd,
             regr_slope(daily_profit, idx) AS slope, sum(revenue) AS revenue, sum(orders) AS orders,
             min(day) AS first_day, max(day) AS last_day FROM t),
w AS (SELECT CAST(max(order_date) AS DATE) AS as_of FROM ledger),
x AS (SELECT s.*, v.velocity,
             ([0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15, 1.20, 1.10, 1.05, 1.25, 1.35])[month(w.as_of)] AS m
      FROM s, v, w WHERE s.n >= 2),
y AS (SELECT *, mp * 30 AS base, slope * 30 * 15 AS trend FROM x),
z AS (SELECT *, base * (m - 1) AS season FROM y)
SELECT round_even((base + trend + season) * 100.0, 0) / 100.0 AS predicted_profit,
       CASE WHEN mp = 0 THEN 50.0
            ELSE round_even(100.0 * least(0.95, greatest(0.5, 1.0 - sd / mp)) * 10.0, 0) / 10.0 END AS confidence,
       CASE WHEN slope > 0 THEN 'increasing' ELSE 'decreasing' END AS direction,
       round_even(base * 100.0, 0) / 100.0 AS base, round_even(trend * 100.0, 0) / 100.0 AS trend,
       round_even(season * 100.0, 0) / 100.0 AS season, round_even(mp * 100.0, 0) / 100.0 AS avg_daily_profit,
       round_even(revenue / orders * 100.0, 0) / 100.0 AS avg_order_value,
       round_even(velocity * 10.0, 0) / 10.0 AS velocity, m AS seasonal_factor,
       CAST(orders AS BIGINT) AS orders, first_day, last_day
FROM z
"""

# Product families of the ledger: name, quantity column, price column, detail column.
FAMILIES = [
    ("Perfume Oil", "oil_quantity", "oil_price", "oil_size"),
    ("Body Splash", "splash_quantity", "splash_price", None),
    ("Boxed Perfume", "boxed_quantity", "boxed_price", None),
]

# Group label used in the family forecast for the families without a size breakdown.
FAMILY_GROUP_LABELS = {"Body Splash": "All Body Splashes", "Boxed Perfume": "All Boxed Perfumes"}


def family_lines(ledger: DataFrame) -> DataFrame:
    """One row per ledger row and product family actually sold (quantity above 0)."""
    structs = [F.struct(F.lit(name).alias("family"),
                        (F.col(size) if size else F.lit(None).cast("string")).alias("detail"),
                        F.col(q).alias("quantity"), F.col(p).alias("unit_price"))
               for name, q, p, size in FAMILIES]
    return (ledger.select("order_id", "received_at", "order_date", "order_type",
                          F.inline(F.array(*structs)))
            .where(F.col("quantity") > 0))


FAMILY_LINES_SQL = """
SELECT order_id, received_at, order_date, order_type, 'Perfume Oil' AS family, oil_size AS detail,
       oil_quantity AS quantity, oil_price AS unit_price FROM ledger WHERE oil_quantity > 0
UNION ALL
SELECT order_id, received_at, order_date, order_type, 'Body Splash', NULL, splash_quantity, splash_price
FROM ledger WHERE splash_quantity > 0
UNION ALL
SELECT order_id, received_at, order_date, order_type, 'Boxed Perfume', NULL, boxed_quantity, boxed_price
FROM ledger WHERE boxed_quantity > 0
"""


def recency_points(days: Column) -> Column:
    """Points for how recently a group last sold: <=7: 10, <=30: 8, <=60: 6, <=90: 4, else 2; unknown: 0."""
    return (F.when(days.isNull(), 0).when(days <= 7, 10).when(days <= 30, 8)
            .when(days <= 60, 6).when(days <= 90, 4).otherwise(2))


def family_demand_forecast(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Demand score and tier per oil bottle size, for all body splashes and for all boxed perfume."""
    lines = family_lines(ledger)
    is_oil = F.col("family") == "Perfume Oil"
    label = F.coalesce(*[F.when(F.col("family") == k, F.lit(v)) for k, v in FAMILY_GROUP_LABELS.items()],
                       F.col("detail"))
    grouped = (lines.where(~is_oil | F.col("detail").isNotNull())
               .groupBy(F.col("family").alias("category"), label.alias("detail"))
               .agg(F.sum("quantity").alias("raw_units"), F.count(F.lit(1)).alias("orders"),
                    F.avg("quantity").alias("mean_q"), F.avg("unit_price").alias("mean_price"),
                    F.to_date(F.max("order_date")).alias("last_order_date")))
    when = (F.broadcast(latest_order_day(ledger)) if as_of is None
            else ledger.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of")))
    oil = F.col("category") == "Perfume Oil"
    units = F.when(oil, F.col("raw_units")).otherwise(F.col("raw_units").cast("long").cast("double"))
    q = F.when(oil, r2("mean_q")).otherwise(r1("mean_q"))
    recency = recency_points(F.datediff("as_of", "last_order_date"))
    score = F.lit(0.4) * units + F.lit(0.3) * F.col("orders") + F.lit(0.2) * q + F.lit(0.1) * recency
    tier = first_match([(score >= 100, "Very High"), (score >= 50, "High"), (score >= 25, "Medium")], "Low")
    return grouped.crossJoin(when).select(
        "category", "detail", F.col("raw_units").cast("long").alias("units"), F.col("orders").cast("long"),
        r1(q).alias("avg_quantity"), r2("mean_price").alias("avg_unit_price"), r2(score).alias("score"),
        "last_order_date", tier.alias("tier"))


FAMILY_DEMAND_FORECAST_SQL = f"""
WITH l AS ({FAMILY_LINES_SQL}),
g AS (SELECT family AS category,
             CASE family WHEN 'Body Splash' THEN 'All Body Splashes' WHEN 'Boxed Perfume' THEN 'All Boxed Perfumes'
                         ELSE detail END AS detail,
             sum(quantity) AS ru, count(*) AS orders, avg(quantity) AS mq, avg(unit_price) AS mp,
             CAST(max(order_date) AS DATE) AS last_order_date
      FROM l WHERE family <> 'Perfume Oil' OR detail IS NOT NULL GROUP BY 1, 2),
w AS (SELECT CAST(max(order_date) AS DATE) AS as_of FROM ledger),
h AS (SELECT g.*,
        CASE WHEN category = 'Perfume Oil' THEN ru ELSE CAST(trunc(ru) AS DOUBLE) END AS u,
        CASE WHEN category = 'Perfume Oil' THEN round_even(mq * 100.0, 0) / 100.0
             ELSE round_even(mq * 10.0, 0) / 10.0 END AS q,
        CASE WHEN last_order_date IS NULL THEN 0 WHEN date_diff('day', last_order_date, w.as_of) <= 7 THEN 10
             WHEN date_diff('day', last_order_date, w.as_of) <= 30 THEN 8
             WHEN date_diff('day', last_order_date, w.as_of) <= 60 THEN 6
             WHEN date_diff('day', last_order_date, w.as_of) <= 90 THEN 4 ELSE 2 END AS rec
      FROM g, w),
k AS (SELECT *, 0.4 * u + 0.3 * orders + 0.2 * q + 0.1 * rec AS sc FROM h)
SELECT category, detail, CAST(trunc(ru) AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       round_even(q * 10.0, 0) / 10.0 AS avg_quantity, round_even(mp * 100.0, 0) / 100.0 AS avg_unit_price,
       round_even(sc * 100.0, 0) / 100.0 AS score, last_order_date,
       CASE WHEN sc >= 100 THEN 'Very High' WHEN sc >= 50 THEN 'High' WHEN sc >= 25 THEN 'Medium' ELSE 'Low' END AS tier
FROM k
"""


def family_forecast_summary(forecast: DataFrame, ledger: DataFrame) -> DataFrame:
    """Groups analysed, 'Very High' and 'High' counts, ledger date range and row count (one row)."""
    tiers = forecast.agg(F.count(F.lit(1)).alias("groups"),
                         F.count_if(F.col("tier") == "Very High").alias("high"),
                         F.count_if(F.col("tier") == "High").alias("medium"))
    span = ledger.agg(F.to_date(F.min("order_date")).alias("first_date"),
                      F.to_date(F.max("order_date")).alias("last_date"),
                      F.count(F.lit(1)).alias("ledger_rows"))
    return tiers.crossJoin(span)


FAMILY_FORECAST_SUMMARY_SQL = f"""
WITH f AS ({FAMILY_DEMAND_FORECAST_SQL})
SELECT CAST((SELECT count(*) FROM f) AS BIGINT) AS groups,
       CAST((SELECT count(*) FROM f WHERE tier = 'Very High') AS BIGINT) AS high,
       CAST((SELECT count(*) FROM f WHERE tier = 'High') AS BIGINT) AS medium,
       CAST(min(order_date) AS DATE) AS first_date, CAST(max(order_date) AS DATE) AS last_date,
       CAST(count(*) AS BIGINT) AS ledger_rows
FROM ledger
"""


def top_families(forecast: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` family groups with the highest rounded demand score."""
    order = [F.desc("score"), F.asc("category"), F.asc("detail")]
    return top_k_ranked(forecast, order, k).select("rank", "category", "detail", "score", "tier")


TOP_FAMILIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, category, detail) AS INTEGER) AS rank,
       category, detail, score, tier
FROM ({FAMILY_DEMAND_FORECAST_SQL}) ORDER BY score DESC, category, detail LIMIT 3
"""


def order_type_patterns(ledger: DataFrame) -> DataFrame:
    """Per order type as stored: sum, mean and count of order totals, and total units; 2 decimals."""
    g = (ledger.where(F.col("order_type").isNotNull()).groupBy("order_type")
         .agg(money_sum("total_price").alias("s"), F.count("total_price").alias("revenue_count"),
              F.sum("total_quantity").alias("q")))
    return g.select("order_type", r2("s").alias("revenue_sum"),
                    r2(F.try_divide(F.col("s"), F.col("revenue_count"))).alias("revenue_mean"),
                    "revenue_count", r2("q").alias("quantity_sum"))


ORDER_TYPE_PATTERNS_SQL = f"""
SELECT order_type, round_even({money('total_price')} * 100.0, 0) / 100.0 AS revenue_sum,
       round_even({money('total_price')} / nullif(count(total_price), 0) * 100.0, 0) / 100.0 AS revenue_mean,
       CAST(count(total_price) AS BIGINT) AS revenue_count,
       round_even(sum(total_quantity) * 100.0, 0) / 100.0 AS quantity_sum
FROM ledger WHERE order_type IS NOT NULL GROUP BY order_type
"""


def retail_vs_wholesale(ledger: DataFrame) -> DataFrame:
    """Per order type as stored: order rows and mean order total."""
    return (ledger.where(F.col("order_type").isNotNull()).groupBy("order_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.try_divide(money_sum("total_price"), F.count("total_price").cast("double")).alias("avg_total")))


RETAIL_VS_WHOLESALE_SQL = f"""
SELECT order_type, CAST(count(*) AS BIGINT) AS orders,
       {money('total_price')} / nullif(count(total_price), 0) AS avg_total
FROM ledger WHERE order_type IS NOT NULL GROUP BY order_type
"""


def ledger_metrics_from_totals(totals: DataFrame, profit_rate: float = PROFIT_RATE,
                               with_margin: bool = True) -> DataFrame:
    """Dashboard KPIs from running totals (revenue, orders, first and last date)."""
    rev, n = F.col("revenue"), F.col("orders")
    profit = F.lit(profit_rate) * rev
    cols = [r2(rev).alias("total_revenue"), n.cast("long").alias("total_orders"),
            r2(safe_div(rev, n.cast("double"))).alias("avg_order_value"), r2(profit).alias("estimated_profit")]
    if with_margin:
        cols.append(F.lit(profit_rate * 100).alias("profit_margin"))
    cols += [F.when(n > 0, r2(profit / n)).otherwise(0.0).alias("avg_profit_per_order"), "first_date", "last_date"]
    return totals.select(*cols)


def ledger_totals(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.coalesce(money_sum("total_price"), F.lit(0.0)).alias("revenue"),
                      F.count(F.lit(1)).alias("orders"),
                      F.to_date(F.min("order_date")).alias("first_date"),
                      F.to_date(F.max("order_date")).alias("last_date"))


def ledger_metrics(ledger: DataFrame, profit_rate: float = PROFIT_RATE) -> DataFrame:
    """Ledger revenue, orders, AOV, flat-rate profit, profit per order and date range (one row)."""
    return ledger_metrics_from_totals(ledger_totals(ledger), profit_rate)


LEDGER_METRICS_SQL = f"""
WITH t AS (SELECT coalesce({money('total_price')}, 0.0) AS rev, count(*) AS n,
                  CAST(min(order_date) AS DATE) AS first_date, CAST(max(order_date) AS DATE) AS last_date FROM ledger)
SELECT round_even(rev * 100.0, 0) / 100.0 AS total_revenue, CAST(n AS BIGINT) AS total_orders,
       round_even(rev / nullif(n, 0) * 100.0, 0) / 100.0 AS avg_order_value,
       round_even(0.6 * rev * 100.0, 0) / 100.0 AS estimated_profit, 60.0 AS profit_margin,
       CASE WHEN n > 0 THEN round_even(0.6 * rev / n * 100.0, 0) / 100.0 ELSE 0.0 END AS avg_profit_per_order,
       first_date, last_date
FROM t
"""


def ledger_dashboard_insights(metrics: DataFrame, targets: tuple[float, float] = (5000.0, 25000.0)) -> DataFrame:
    """The dashboard's profit hints from the ledger KPIs (one row).

    ``metrics`` is :func:`ledger_metrics`. Margin to 1 decimal, profit per order
    to 2, and ``max(1, round(target / p))`` orders for each target (halves to
    even), NULL unless the profit per order ``p`` is positive.
    """
    p = F.col("avg_profit_per_order")
    needed = [F.when(p > 0, F.greatest(F.lit(1.0), F.rint(F.lit(t) / p))).cast("long").alias(f"orders_for_{int(t)}")
              for t in targets]
    return metrics.select(r1("profit_margin").alias("profit_margin"), r2(p).alias("avg_profit_per_order"), *needed)


LEDGER_DASHBOARD_INSIGHTS_SQL = f"""
WITH m AS ({LEDGER_METRICS_SQL})
SELECT round_even(profit_margin * 10.0, 0) / 10.0 AS profit_margin,
       round_even(avg_profit_per_order * 100.0, 0) / 100.0 AS avg_profit_per_order,
       CASE WHEN avg_profit_per_order > 0
            THEN CAST(greatest(1.0, round_even(5000.0 / avg_profit_per_order, 0)) AS BIGINT) END AS orders_for_5000,
       CASE WHEN avg_profit_per_order > 0
            THEN CAST(greatest(1.0, round_even(25000.0 / avg_profit_per_order, 0)) AS BIGINT) END AS orders_for_25000
FROM m
"""


def ledger_report_summary(ledger: DataFrame) -> DataFrame:
    """The report page's headline row: ledger KPIs, the 30-day profit forecast and family-forecast counts.

    Forecast columns are NULL when the ledger has fewer than two active days.
    """
    metrics = ledger_metrics(ledger)
    forecast = profit_forecast_30d(ledger).select("predicted_profit", "confidence", "direction")
    families = family_demand_forecast(ledger).agg(
        F.count(F.lit(1)).alias("family_groups"),
        F.count_if(F.col("tier").isin("Very High", "High")).alias("strong_family_groups"))
    return (metrics.select("total_orders", "total_revenue", "estimated_profit", "profit_margin", "avg_order_value",
                           "first_date", "last_date")
            .join(forecast, how="left").crossJoin(families))


LEDGER_REPORT_SUMMARY_SQL = f"""
WITH m AS ({LEDGER_METRICS_SQL}), f AS ({PROFIT_FORECAST_30D_SQL}), g AS ({FAMILY_DEMAND_FORECAST_SQL})
SELECT m.total_orders, m.total_revenue, m.estimated_profit, m.profit_margin, m.avg_order_value, m.first_date,
       m.last_date, f.predicted_profit, f.confidence, f.direction,
       (SELECT CAST(count(*) AS BIGINT) FROM g) AS family_groups,
       (SELECT CAST(count(*) FILTER (WHERE tier IN ('Very High', 'High')) AS BIGINT) FROM g) AS strong_family_groups
FROM m LEFT JOIN f ON true
"""


PROFIT_FORECAST_BY_ORDER_TYPE_SQL = f"""
WITH d AS (SELECT order_type, CAST(order_date AS DATE) AS day, {money('total_price')} AS revenue,
                  CAST(count(*) AS BIGINT) AS orders
           FROM ledger WHERE order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, 0.6 * revenue AS daily_profit,
             row_number() OVER (PARTITION BY order_type ORDER BY day DESC) AS newest_first FROM d),
t AS (SELECT order_type, day, revenue, orders, daily_profit,
             row_number() OVER (PARTITION BY order_type ORDER BY day) - 1 AS idx
      FROM r WHERE newest_first <= 30),
c AS (SELECT order_type, count(*) AS n FROM t GROUP BY 1),
v AS (SELECT t.order_type, c.n, avg(daily_profit) FILTER (WHERE idx < 7) AS f,
             avg(daily_profit) FILTER (WHERE idx >= c.n - 7) AS l
      FROM t JOIN c ON t.order_type = c.order_type GROUP BY t.order_type, c.n),
vel AS (SELECT order_type, CASE WHEN n >= 14 AND f > 0 THEN (l - f) / f * 100 ELSE 0.0 END AS velocity FROM v),
s AS (SELECT order_type, count(*) AS n, avg(daily_profit) AS mp, stddev_samp(daily_profit) AS sd,
             regr_slope(daily_profit, idx) AS slope, sum(revenue) AS revenue, sum(orders) AS orders,
             min(day) AS first_day, max(day) AS last_day FROM t GROUP BY 1),
w AS (SELECT CAST(max(order_date) AS DATE) AS as_of FROM ledger),
x AS (SELECT s.*, vel.velocity,
             ([0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15, 1.20, 1.10, 1.05, 1.25, 1.35])[month(w.as_of)] AS m
      FROM s JOIN vel ON s.order_type = vel.order_type, w WHERE s.n >= 2),
y AS (SELECT *, mp * 30 AS base, slope * 30 * 15 AS trend FROM x),
z AS (SELECT *, base * (m - 1) AS season FROM y)
SELECT order_type, round_even((base + trend + season) * 100.0, 0) / 100.0 AS predicted_profit,
       CASE WHEN mp = 0 THEN 50.0
            ELSE round_even(100.0 * least(0.95, greatest(0.5, 1.0 - sd / mp)) * 10.0, 0) / 10.0 END AS confidence,
       CASE WHEN slope > 0 THEN 'increasing' ELSE 'decreasing' END AS direction,
       round_even(base * 100.0, 0) / 100.0 AS base, round_even(trend * 100.0, 0) / 100.0 AS trend,
       round_even(season * 100.0, 0) / 100.0 AS season, round_even(mp * 100.0, 0) / 100.0 AS avg_daily_profit,
       round_even(revenue / orders * 100.0, 0) / 100.0 AS avg_order_value,
       round_even(velocity * 10.0, 0) / 10.0 AS velocity, m AS seasonal_factor,
       CAST(orders AS BIGINT) AS orders, first_day, last_day
FROM z
"""
