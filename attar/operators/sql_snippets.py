"""Reusable DuckDB SQL fragments for the reference queries beside each operator.

Each reference query states in plain SQL what its operator returns, so tests
can compare the Spark plan with an independent engine.
"""

# Day-first d/M/yyyy text as a DATE; anything else (other formats,
# impossible dates, empty text) is NULL.
DAY_FIRST_DATE_SQL = (
    "(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN try_strptime({col}, '%d/%m/%Y')::DATE END)"
)


def day_first(col: str) -> str:
    return DAY_FIRST_DATE_SQL.format(col=col)


def r1(expr: str) -> str:
    return f"(round_even(({expr}) * 10.0, 0) / 10.0)"


def r2(expr: str) -> str:
    return f"(round_even(({expr}) * 100.0, 0) / 100.0)"


def money(expr: str) -> str:
    """Exact money sum, as in ``attar.functions.money_sum``."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"
