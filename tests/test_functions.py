"""Column helpers: half-even rounding, exact rational rounding, day-first dates."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from attar.functions import day_first_date, div_round_half_even, r1, r2


def test_rounding_matches_numpy_and_duckdb(spark):
    rng = random.Random(7)
    values = [rng.randint(-100000, 100000) / 1000 for _ in range(3000)] + [2.675, 0.125, 0.375, 1.005, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [(r[0], r[1]) for r in df.select(r1("x"), r2("x")).collect()]
    con = duckdb.connect()
    want_db = con.execute("SELECT round_even(x * 10.0, 0) / 10.0, round_even(x * 100.0, 0) / 100.0 "
                          "FROM (SELECT unnest(?) AS x)", [values]).fetchall()
    want_np = [(float(np.rint(v * 10.0) / 10.0), float(np.rint(v * 100.0) / 100.0)) for v in values]
    assert got == want_np
    assert got == [tuple(w) for w in want_db]


@pytest.mark.parametrize("total,count,expected", [(5, 2, 2), (7, 2, 4), (-5, 2, -2), (1, 3, 0), (2, 3, 1),
                                                  (812, 10, 81), (815, 10, 82), (825, 10, 82)])
def test_div_round_half_even(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "t bigint, n bigint")
    assert df.select(div_round_half_even(F.col("t"), F.col("n"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("01/07/2024", dt.date(2024, 7, 1)), ("1/7/2024", dt.date(2024, 7, 1)), ("29/02/2024", dt.date(2024, 2, 29)),
    ("31/02/2025", None), ("13/13/2024", None), ("n/a", None), ("", None), ("2025-01-05", None),
    ("1/7/24", None), (" 01/07/2024", None), ("01/07/20245", None), (None, None)])
def test_day_first_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(day_first_date("d")).first()[0] == expected


def _half_even(total: int, count: int) -> int:
    from fractions import Fraction
    return round(Fraction(total, count))  # Python rounds a Fraction's halves to even


def test_div_round_half_even_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    cases = []

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.integers(-10**9, 10**9), st.integers(1, 10**6))
    def collect(total, count):
        cases.append((total, count))

    collect()
    df = spark.createDataFrame(cases, "t bigint, n bigint")
    got = df.select("t", "n", div_round_half_even(F.col("t"), F.col("n")).alias("r")).collect()
    assert all(r.r == _half_even(r.t, r.n) for r in got)


def test_day_first_date_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.one_of(
        st.tuples(st.integers(0, 35), st.integers(0, 14), st.integers(1, 9999)).map(
            lambda t: f"{t[0]}/{t[1]}/{t[2]:04d}"),
        st.tuples(st.integers(1, 31), st.integers(1, 12), st.integers(2000, 2030)).map(
            lambda t: f"{t[0]:02d}/{t[1]:02d}/{t[2]}"),
        st.text(alphabet="0123456789/- ", max_size=12)))
    def collect(text):
        texts.append(text)

    collect()

    def expected(text):
        parts = text.split("/")
        if len(parts) != 3 or not all(p.isdigit() for p in parts):
            return None
        d, m, y = parts
        if not (1 <= len(d) <= 2 and 1 <= len(m) <= 2 and len(y) == 4):
            return None
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "d string")
    for r in df.select("d", day_first_date("d").alias("p")).collect():
        assert r.p == expected(r.d), r.d
