"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["catalog", "shoppers", "shop_orders", "ledger", "csv_lines", "product_changes",
          "shopper_changes", "price_requests", "profit_targets"]


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) or isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def assert_same_rows(spark_df, sql: str, root: str, rel: float = 1e-9, abs_: float = 1e-6) -> int:
    """Both sides hold the same multiset of rows (floats within tolerance). Returns the row count."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp_df = duckdb_frame(sql, root)
    assert list(exp_df.columns) == cols, f"columns differ: {list(exp_df.columns)} vs {cols}"
    exp = [tuple(_norm(v) for v in row) for row in exp_df.itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    got_s, exp_s = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{c}: {a} vs {b} in {g} / {e}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), f"{c}: {a} vs {b} in {g} / {e}"
            elif isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
                assert a == b, f"{c}: {a} vs {b}"
            elif isinstance(a, dt.date) and isinstance(b, (dt.date, dt.datetime)):
                assert a == (b.date() if isinstance(b, dt.datetime) else b), f"{c}: {a} vs {b}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {e}"
    return len(got)
