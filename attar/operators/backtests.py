"""How good past forecasts would have been.

Each forecast is repeated as of every month's end with the rows known by then, and
compared with the 30 days that followed. The order rows and the ledger are reduced
once, to totals between cut-off dates or per day; every cut-off is then answered
from those totals, so the number of reads doesn't grow with the number of months.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.functions import money_sum
from attar.operators.ledger import PROFIT_RATE, profit_forecast_of_days
from attar.operators.sales import with_order_day
from attar.operators.sql_snippets import day_first

PRODUCT_COMPARISON = "cutoff date, product_id string, predicted_units double, actual_units bigint"


def month_ends(orders: DataFrame, horizon: int = 30) -> list[tuple[date, int]]:
    """Month ends that ``horizon`` further days of orders follow, each with the days of history before it."""
    months = (with_order_day(orders).groupBy(F.trunc("order_day", "month").alias("month"))
              .agg(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
              .where("month is not null").orderBy("month").collect())  # one row a calendar month
    ends = [(m["month"].replace(day=monthrange(m["month"].year, m["month"].month)[1]), m["last"]) for m in months]
    return [(end, max(1, (last - months[0]["first"]).days)) for end, last in ends
            if end + timedelta(days=horizon) <= months[-1]["last"]]


def product_forecast_comparison(orders: DataFrame, catalog: DataFrame, horizon: int = 30) -> DataFrame:
    """Per month's end and catalog product: units predicted for the next ``horizon`` days, and units then sold.

    The prediction is that of the product demand forecast, unrounded, had it run on
    that day. Keys match exactly; a product without sales has 0 of both.
    """
    ends = month_ends(orders, horizon)
    if not ends:
        return orders.sparkSession.createDataFrame([], PRODUCT_COMPARISON)
    bounds = sorted({end + timedelta(days=d) for end, _ in ends for d in (0, horizon)})
    period = reduce(add, [(F.col("order_day") > F.lit(b)).cast("int") for b in bounds])
    sold = (with_order_day(orders).withColumn("period", period).where(F.col("period") < len(bounds))
            .groupBy("product_id", "period").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
            .groupBy("product_id").agg(F.collect_list(F.struct("period", "units")).alias("sold")))  # an entry a period

    def units(first: Column, last: Column) -> Column:
        inside = lambda x: F.when(x["period"].between(first, last), x["units"]).otherwise(F.lit(0))
        return F.coalesce(F.aggregate("sold", F.lit(0).cast("bigint"), lambda total, x: total + inside(x)), F.lit(0))

    cutoffs = F.explode(F.array(*[
        F.struct(F.lit(end).alias("cutoff"), F.lit(bounds.index(end)).alias("known"),
                 F.lit(bounds.index(end + timedelta(days=horizon))).alias("then"), F.lit(span).alias("span"))
        for end, span in ends])).alias("c")
    return (catalog.select("product_id").join(sold, "product_id", "left").select("*", cutoffs)
            .select("c.cutoff", "product_id", (units(F.lit(0), F.col("c.known")) / F.col("c.span") * horizon).alias("predicted_units"),
                    units(F.col("c.known") + 1, F.col("c.then")).alias("actual_units")))


def demand_forecast_backtest(comparison: DataFrame) -> DataFrame:
    """Per month's end, over all products: predicted and actual units, and the mean error of a product."""
    return comparison.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("products"), F.sum("predicted_units").alias("predicted_units"),
        F.sum("actual_units").alias("actual_units"),
        F.avg(F.abs(F.col("predicted_units") - F.col("actual_units"))).alias("mean_abs_error"))


DEMAND_FORECAST_BACKTEST_SQL = f"""
WITH o AS (SELECT product_id, coalesce(quantity, 0) AS quantity, {day_first('order_date')} AS day FROM shop_orders),
e AS (SELECT DISTINCT last_day(day) AS cutoff FROM o WHERE day IS NOT NULL),
c AS (SELECT cutoff, greatest(1, (SELECT date_diff('day', min(day), max(day)) FROM o WHERE day <= cutoff)) AS span
      FROM e WHERE cutoff + INTERVAL 30 DAY <= (SELECT max(day) FROM o)),
p AS (SELECT c.cutoff, g.product_id, coalesce(sum(quantity) FILTER (WHERE day <= cutoff), 0) / any_value(span) * 30 AS predicted,
             coalesce(sum(quantity) FILTER (WHERE day > cutoff AND day <= cutoff + INTERVAL 30 DAY), 0) AS actual
      FROM c CROSS JOIN catalog g LEFT JOIN o ON o.product_id = g.product_id GROUP BY c.cutoff, g.product_id)
SELECT cutoff, CAST(count(*) AS BIGINT) AS products, CAST(sum(predicted) AS DOUBLE) AS predicted_units,
       CAST(sum(actual) AS BIGINT) AS actual_units, avg(abs(predicted - actual)) AS mean_abs_error
FROM p GROUP BY cutoff
"""


def profit_forecast_backtest(daily: DataFrame, horizon: int = 30, profit_rate: float = PROFIT_RATE) -> DataFrame:
    """Per month's end: the profit forecast from the days up to it, and the profit of the ``horizon`` days after it.

    ``daily`` is :func:`attar.operators.ledger.daily_sales`, a row for each calendar
    day with orders, so all joins here are as small as the calendar.
    """
    newest = daily.agg(F.max("day").alias("newest"))
    ends = (daily.select(F.last_day("day").alias("cutoff")).distinct().join(F.broadcast(newest))  # one row
            .where(F.date_add("cutoff", horizon) <= F.col("newest")).select("cutoff"))
    known = daily.join(F.broadcast(ends), F.col("day") <= F.col("cutoff"))
    after = (F.col("day") > F.col("cutoff")) & (F.col("day") <= F.date_add("cutoff", horizon))
    actual = daily.join(F.broadcast(ends), after).groupBy("cutoff").agg(money_sum("revenue").alias("revenue"))
    predicted = profit_forecast_of_days(known, as_of=F.col("cutoff"), horizon=horizon, by=("cutoff",))
    error = F.col("predicted_profit") - F.col("actual_profit")
    return (predicted.join(actual, "cutoff", "left")
            .select("cutoff", "predicted_profit", (F.lit(profit_rate) * F.coalesce("revenue", F.lit(0.0))).alias("actual_profit"))
            .select("*", error.alias("error"), F.try_divide(error * 100, F.col("actual_profit")).alias("error_percent")))
