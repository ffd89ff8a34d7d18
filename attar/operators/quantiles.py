"""Exact quantiles, however many different values a column has.

Spark's ``percentile`` keeps every distinct value in one task. That is right for
columns with few of them, such as list prices. For others an approximate pass
brackets each quantile, a count of the values below the bracket keeps the ranks
exact, and only the bracket is looked at again, until it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct values that one task, or the driver, may hold.
FEW = 100_000
#: ``percentile_approx`` is off by at most this share of the rows.
RANK_ERROR = 1 / 10_000


def exact_quantiles(rows: DataFrame, measures: dict[str, Column], shares: list[float], few: int = FEW) -> dict[str, list[float] | None]:
    """Per measure: its quantiles over non-null values, interpolated between neighbours; None without values."""
    values = rows.select(*[c.cast("double").alias(name) for name, c in measures.items()])
    distinct = values.agg(*[F.approx_count_distinct(name).alias(name) for name in measures]).first()
    small = [name for name in measures if distinct[name] <= few]
    found = values.agg(*[F.percentile(name, shares).alias(name) for name in small]).first().asDict() if small else {}
    for name in measures.keys() - found.keys():
        column = values.select(F.col(name).alias("value")).where("value is not null")
        found[name] = [_quantile(column, share, few) for share in shares]
    return found


def _quantile(values: DataFrame, share: float, few: int) -> float:
    size = values.count()
    position = share * (size - 1)
    low, high = values_at(values, size, math.floor(position), math.ceil(position), few)
    part = position - math.floor(position)
    return low if part == 0 else (1 - part) * low + part * high


def values_at(values: DataFrame, size: int, first: int, last: int, few: int = FEW) -> tuple[float, float]:
    """The values at two neighbouring or equal ranks, from 0, of the ``size`` non-null doubles in the column ``value``."""
    margin = 2 * RANK_ERROR
    while values.agg(F.approx_count_distinct("value")).first()[0] > few:
        ends = [max(0.0, first / size - margin), min(1.0, (last + 1) / size + margin)]
        low, high = values.agg(F.percentile_approx("value", ends, round(1 / RANK_ERROR))).first()[0]
        inside = F.col("value").between(low, high)
        below, held = values.agg(F.count_if(F.col("value") < low), F.count_if(inside)).first()
        if not below <= first <= last < below + held:
            margin *= 2
            continue
        values, size, first, last = values.where(inside), held, first - below, last - below
    counted = values.groupBy("value").count().orderBy("value").collect()  # few distinct values
    at, seen, ends = iter(counted), 0, []
    row = next(at)
    for rank in (first, last):
        while rank >= seen + row["count"]:
            seen, row = seen + row["count"], next(at)
        ends.append(row["value"])
    return ends[0], ends[1]
