"""Reading the shop's headed CSV files into the declared table schemas.

Header names are normalised (trimmed, lower-cased, spaces to underscores,
aliases applied) on the driver, since they are the file's column names, not
data. Values are read as text and typed with Spark expressions: a value
that does not parse becomes NULL instead of failing the job. Absent
columns take the table's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.sources.csv_uploads import (CUSTOMER_UPLOADS, ORDER_UPLOADS, PRODUCT_UPLOADS, UploadSpec, as_integer,
                                       as_number)
from attar.sources.tables import SCHEMAS

_READ = {"header": "true", "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "escape": '"', "mode": "PERMISSIVE"}

# Where a file's column (after aliases) lands in the table, when the names differ.
_TABLE_NAMES = {"orders": {"date": "order_date"}, "products": {}, "customers": {}}
_TABLES = {"orders": "shop_orders", "products": "catalog", "customers": "shoppers"}


def normalize_name(name: str, aliases: dict) -> str:
    n = name.strip().lower().replace(" ", "_")
    return {a.replace(" ", "_"): t for a, t in aliases.items()}.get(n, n)


def _typed(c: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return as_integer(c)
    if data_type == "double":
        return as_number(c)
    return c


def read_headed_csv(spark: SparkSession, path: str, spec: UploadSpec) -> DataFrame:
    """Read headed CSV files of one kind (orders, products or customers) as the matching table."""
    raw = spark.read.options(**_READ).csv(path)
    names = [normalize_name(c, spec.aliases) for c in raw.columns]
    df = raw.toDF(*names)
    table = _TABLES[spec.kind]
    rename = _TABLE_NAMES[spec.kind]
    out = []
    for col in spec.columns:
        field = SCHEMAS[table][rename.get(col, col)]
        if col in names:
            value = _typed(F.nullif(F.col(col), F.lit("")), field.dataType.simpleString())
        else:
            value = F.lit(spec.absent_defaults.get(col))
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, ORDER_UPLOADS)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, PRODUCT_UPLOADS)


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, CUSTOMER_UPLOADS)


# The wide ledger file's column headers, and the table column each one fills.
LEDGER_HEADERS = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Order Type": "order_type",
    "Total Price": "total_price",
    "Total Quantity": "total_quantity",
    "Perfume Oils Quantity": "oil_quantity",
    "Perfume Oils Bottle Sizes": "oil_size",
    "Unit Price(Perfume Oil)": "oil_price",
    "Body Splashes Quantity": "splash_quantity",
    "Unit Price (Body Splashes)": "splash_price",
    "Boxed Perfume Quantity": "boxed_quantity",
    "Boxed Perfume(Unit Price)": "boxed_price",
    "Payment Method": "payment_method",
    "Shipping Method": "shipping_method",
    "Shipping Cost": "shipping_cost",
}

# Day-first order dates with an optional time; other dates are read as ISO text.
DAY_FIRST_TIME = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}(?:\.\d+)?))?)?\s*$"

#: Rows of a ledger file. A record may span lines, so a file is read by one task.
LEDGER_FILE_ROWS = 1_000_000


def wall_clock_time(text: Column) -> Column:
    """A time as written, without a time zone, so clock changes cannot shift it; NULL if it is none."""
    day, month, year, hour, minute, second = (F.nullif(F.regexp_extract(text, DAY_FIRST_TIME, i), F.lit("")) for i in range(1, 7))
    part = lambda value, kind: F.coalesce(value, F.lit("0")).cast(kind)
    return F.coalesce(text.try_cast("timestamp_ntz"), F.when(text.rlike(DAY_FIRST_TIME), F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), part(hour, "int"), part(minute, "int"), part(second, "decimal(16,6)"))))


def write_ledger_csv(ledger: DataFrame, path: str, rows_per_file: int = LEDGER_FILE_ROWS) -> None:
    """Write the ledger as headed CSV files with the shop's column names; every value is quoted, NULL is empty."""
    columns = [F.col(name).alias(header) for header, name in LEDGER_HEADERS.items()]
    (ledger.select(*columns).write.options(header="true", quoteAll="true", escape='"', nullValue="", emptyValue="", ignoreLeadingWhiteSpace="false",
                                           ignoreTrailingWhiteSpace="false", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("maxRecordsPerFile", rows_per_file).csv(path))


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide sales-ledger CSV: one file, or a folder of files with equal headers.

    Columns are found by their header, in any order and with any outer spaces;
    those the file lacks are NULL. An empty field is NULL. All other text stays as it
    is, line breaks included. Numbers and dates that cannot be read become NULL. The
    file has no arrival time, so the order date stands in for it.
    """
    raw = spark.read.options(**_READ, multiLine="true").csv(path)
    names = {c.strip(): i for i, c in enumerate(raw.columns)}
    raw = raw.toDF(*[f"_{i}" for i in range(len(raw.columns))])
    out = []
    for header, name in LEDGER_HEADERS.items():
        kind = SCHEMAS["ledger"][name].dataType
        value = F.nullif(F.col(f"_{names[header]}"), F.lit("")) if header in names else F.lit(None).cast("string")
        typed = value if kind.simpleString() == "string" else wall_clock_time(value) if name == "order_date" else value.try_cast(kind)
        out.append(typed.alias(name))
    return raw.select(*out).withColumn("received_at", F.col("order_date"))
