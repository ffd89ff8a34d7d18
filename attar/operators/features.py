"""Feature preparation for the price and profit models.

Category levels are a fitted vocabulary: one small aggregate collects the
distinct values of each category column (as a string indexer would); the
flags themselves are plain column expressions, so encoding stays inside
whole-stage code generation. The train/test side of a row is a hash of the
seed and the row's identity, so it does not depend on partitioning, row order
or reruns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.operators.profiling import CLEAN_LEDGER_SQL, NUMERIC_FEATURES

CATEGORY_FEATURES = ["order_type", "payment_method", "shipping_method"]
ROW_ID = ["order_id", "received_at"]


@dataclass(frozen=True)
class OneHotSpec:
    """Kept levels per category column (sorted ascending, first level dropped)."""

    numeric: tuple[str, ...]
    levels: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={v}" for c, vals in self.levels for v in vals]

    def columns(self) -> list[Column]:
        """One double column per feature, in ``names`` order; numeric NULLs stay NULL."""
        cols = [F.col(c).cast("double") for c in self.numeric]
        cols += [F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for c, vals in self.levels for v in vals]
        return cols


def fit_one_hot(df: DataFrame, numeric: list[str] = NUMERIC_FEATURES,
                categories: list[str] = CATEGORY_FEATURES) -> OneHotSpec:
    """Collect each category's distinct non-null values (a bounded vocabulary) and drop the first."""
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categories]).first()
    levels = tuple((c, tuple(sorted(row[c] or [])[1:])) for c in categories)
    return OneHotSpec(tuple(numeric), levels)


def one_hot_features(clean: DataFrame, spec: OneHotSpec | None = None) -> DataFrame:
    """Each row's feature vector (numeric features, then kept dummies) and the matching names."""
    spec = spec or fit_one_hot(clean)
    return clean.select(*ROW_ID, F.array(*spec.columns()).alias("features"),
                        F.array(*[F.lit(n) for n in spec.names]).alias("names"))


def train_test_split(df: DataFrame, seed: int = 42, test_share: float = 0.2, ids: list[str] = ROW_ID) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a hash of the seed and the row identity."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ids]), F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn("split", F.when(bucket < test_share, "test").otherwise("train"))


def standardize_features(df: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per feature: mean and population standard deviation over non-null values (one pass)."""
    wide = df.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
               for c in features]
    return wide.select(F.inline(F.array(*entries)))


STANDARDIZE_FEATURES_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std FROM c" for c in NUMERIC_FEATURES)


def scaled(col: Column, mean: Column, std: Column) -> Column:
    """``(x - mean) / std``; NULL when the deviation is 0."""
    return F.try_divide(col - mean, std)


def training_frame(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order rows projected into the ledger's shape, with ``total_price`` (quantity x price) as label."""
    products = catalog.select("product_id", "unit_price", "size")
    q = F.col("quantity").cast("double")
    return (orders.join(products, "product_id", "left")
            .select("order_id", "order_type", q.alias("total_quantity"), q.alias("oil_quantity"),
                    F.col("size").alias("oil_size"), F.col("unit_price").alias("oil_price"),
                    F.lit(0.0).alias("splash_quantity"), F.lit(None).cast("double").alias("splash_price"),
                    F.lit(0.0).alias("boxed_quantity"), F.lit(None).cast("double").alias("boxed_price"),
                    "payment_method", F.col("shipping_mode").alias("shipping_method"),
                    F.lit(None).cast("double").alias("shipping_cost"),
                    (F.col("quantity") * F.col("unit_price")).alias("total_price")))


TRAINING_FRAME_SQL = """
SELECT o.order_id, o.order_type, CAST(o.quantity AS DOUBLE) AS total_quantity, CAST(o.quantity AS DOUBLE) AS oil_quantity,
       c.size AS oil_size, c.unit_price AS oil_price, 0.0 AS splash_quantity, CAST(NULL AS DOUBLE) AS splash_price,
       0.0 AS boxed_quantity, CAST(NULL AS DOUBLE) AS boxed_price, o.payment_method,
       o.shipping_mode AS shipping_method, CAST(NULL AS DOUBLE) AS shipping_cost, o.quantity * c.unit_price AS total_price
FROM shop_orders o LEFT JOIN catalog c ON o.product_id = c.product_id
"""


def _one_hot_sql() -> str:
    levels = ", ".join(f"list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL))[2:] AS lv_{c}"
                       for c in CATEGORY_FEATURES)
    numeric = ", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC_FEATURES)
    flags = ", ".join(f"list_transform(lv_{c}, lambda x: CASE WHEN c.{c} = x THEN 1.0 ELSE 0.0 END)"
                      for c in CATEGORY_FEATURES)
    names = ", ".join(f"'{c}'" for c in NUMERIC_FEATURES)
    flag_names = ", ".join(f"list_transform(lv_{c}, lambda x: '{c}=' || x)" for c in CATEGORY_FEATURES)
    return (f"WITH c AS ({CLEAN_LEDGER_SQL}), lv AS (SELECT {levels} FROM c)\n"
            f"SELECT c.order_id, c.received_at, list_concat([{numeric}], {flags}) AS features,\n"
            f"       list_concat([{names}], {flag_names}) AS names\nFROM c, lv")


ONE_HOT_FEATURES_SQL = _one_hot_sql()
