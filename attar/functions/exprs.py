"""Rounding, guarded division, day-first dates and ordered rules as Spark columns.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day first, one or two digits for day and month, a four-digit year.
DAY_FIRST_PATTERN = "d/M/yyyy"

# Money and quantities are summed as exact decimals, so a sum does not depend
# on how rows are spread over partitions or stream batches.
MONEY_TYPE = "decimal(38,10)"


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, as ``rint(x * 10^k) / 10^k``.

    Spark's ``round`` and ``bround`` work on the decimal expansion of the double
    and so disagree with numpy and DuckDB on many binary ties; scaling and
    ``rint`` matches both.
    """
    scale = float(10 ** digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def r1(col: Column | str) -> Column:
    return round_half_even(col, 1)


def r2(col: Column | str) -> Column:
    return round_half_even(col, 2)


def safe_div(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """``num / den``; ``default`` (NULL if not given) when ``den`` is 0 or NULL."""
    out = F.try_divide(num, den)
    return out if default is None else F.coalesce(out, F.lit(default) if not isinstance(default, Column) else default)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_TYPE)).cast("double")


def div_round_half_even(total: Column, count: Column) -> Column:
    """Round the rational ``total / count`` of two integers to an integer, halves to even.

    Used to average values that were already rounded (kept as integers of
    tenths), so the mean's rounding is exact and order independent.
    """
    q = F.floor(total / count).cast("long")
    rem = total - q * count
    twice = rem * 2
    return (F.when(twice > count, q + 1)
            .when(twice < count, q)
            .otherwise(q + F.pmod(q, F.lit(2))))


def day_first_date(col: Column | str) -> Column:
    """Parse ``d/M/yyyy`` text; anything else, impossible dates included, is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, DAY_FIRST_PATTERN)


def first_match(rules: Iterable[tuple[Column, Column | object]], default: Column | object) -> Column:
    """An ordered rule table: the value of the first condition that holds.

    A condition that evaluates to NULL (for example a test on a missing
    stock level) counts as false.
    """
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(F.coalesce(cond, F.lit(False)), v) if out is None else out.when(F.coalesce(cond, F.lit(False)), v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)
