"""Jobs that profile and clean the ledger and prepare model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attar.operators import features, profiling
from attar.sources.sinks import write_table
from attar.sources.tables import ShopTables
from attar.session import new_run_dir


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).ledger


def cleaned_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned ledger as a lazy frame (no write); its medians are computed once, as a one-row local table."""
    ledger = _ledger(spark, root)
    medians = profiling.ledger_medians(ledger)
    return profiling.clean_ledger(ledger, spark.createDataFrame([tuple(medians.first())], medians.schema))


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Clean the ledger, write it as a new table and return the written table."""
    path = write_table(cleaned_ledger(spark, root), new_run_dir(spark, "clean_ledger"))
    return spark.read.parquet(path)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_profile(_ledger(spark, root))


def fill_constants(spark: SparkSession, root: str) -> DataFrame:
    return profiling.fill_constants(_ledger(spark, root))


def impute_medians(spark: SparkSession, root: str) -> DataFrame:
    return profiling.impute_medians(_ledger(spark, root))


def impute_shipping_cost(spark: SparkSession, root: str) -> DataFrame:
    return profiling.impute_shipping_cost(_ledger(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    orders, ledger = t.shop_orders, t.ledger
    return profiling.duplicate_rows({
        "shop_orders": (orders, orders.columns),
        "ledger": (ledger, [c for c in ledger.columns if c != "received_at"]),
    })


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.correlation_matrix(cleaned_ledger(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profiling.iqr_outliers(cleaned_ledger(spark, root))


def approx_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_iqr_outliers(cleaned_ledger(spark, root))


def approx_ledger_medians(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_ledger_medians(_ledger(spark, root))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.target_correlations(cleaned_ledger(spark, root))


def target_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return profiling.target_dispersion(_ledger(spark, root))


def one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    return features.one_hot_features(cleaned_ledger(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return features.train_test_split(_ledger(spark, root).select(*features.ROW_ID))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return features.standardize_features(cleaned_ledger(spark, root))


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return features.training_frame(t.shop_orders, t.catalog)
