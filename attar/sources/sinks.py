"""Writing results: Parquet tables, headed CSV snapshots and JSON records.

Every write goes to a folder the caller names and that does not exist yet, so
a job never overwrites a path it may be reading from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path`` (a new folder by default) and return the path."""
    df.write.mode(mode).parquet(path)
    return path


# Values keep their spaces (names and cities carry trailing ones); NULL is an empty field,
# an empty string a quoted empty field (""), and quotes inside values are doubled.
CSV_OPTIONS = {"header": "true", "nullValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
#: Rows a CSV file. A file whose values may hold line breaks is read by one task, so its size has to be bounded.
CSV_ROWS = 250_000
# Stand-in for a quoted empty field while reading, so it is not taken for NULL.
_EMPTY_MARK = "\u0001"


def write_csv_snapshot(tables: dict[str, DataFrame], snapshot_dir: str) -> dict[str, str]:
    """Write each table as headed CSV under ``snapshot_dir/<name>``; NULLs become empty fields."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(snapshot_dir, name)
        df.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS).csv(path)
        paths[name] = path
    return paths


def read_csv_snapshot(spark, path: str, schema) -> DataFrame:
    """Read one table written by :func:`write_csv_snapshot` back with its schema.

    Empty fields read as NULL and quoted empty fields as empty strings.
    """
    raw = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=_EMPTY_MARK, multiLine="true").csv(path)
    return raw.select([F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if f.dataType.typeName() == "string" else F.col(f.name) for f in schema.fields])


def write_json_records(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as JSON lines (one record per row) under ``out_dir/<name>``."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
        paths[name] = path
    return paths
