"""Model training, evaluation, persistence and batch scoring jobs.

Training rows are persisted (memory, spilling to disk) once per job and reused
by every pass of every model fitted in the job. Their lineage is short (scan,
clean, split), so blocks lost with an executor are recomputed from it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.operators import kpis, models as M, planning, profiling
from attar.operators.features import ROW_ID, fit_one_hot, train_test_split
from attar.session import checkpoint_root, new_run_dir, state_dir
from attar.sources.sinks import write_table
from attar.sources.tables import ShopTables


def _cleaned(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """(raw ledger, cleaned ledger, medians) with the medians computed once, as a one-row local table."""
    ledger = ShopTables(spark, root).ledger
    medians = profiling.ledger_medians(ledger)
    row = medians.first()
    fixed = spark.createDataFrame([tuple(row)], medians.schema)
    return ledger, profiling.clean_ledger(ledger, fixed), row.asDict()


#: Session setting for the least number of partitions that models are fitted on.
TRAINING_PARTITIONS_CONF = "spark.attar.trainingPartitions"
#: Rows a partition above which there are more. A forest keeps some 1.6 kB a row, and a task reads all of its rows in every pass.
PARTITION_ROWS = 150_000


def _spread(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rows reused by iterative fitting, dealt out and ordered by their own values.

    Bagging draws by partition and position, so a forest would otherwise depend
    on how the input files were split. Only ``spark.attar.trainingPartitions``
    (32 unless set; a few times the cores of a large cluster is good) and the
    number of rows decide.
    """
    n = max(int(spark.conf.get(TRAINING_PARTITIONS_CONF, "32")), math.ceil(rows.count() / PARTITION_ROWS))
    return rows.repartition(n, *rows.columns).sortWithinPartitions(*rows.columns).persist(StorageLevel.MEMORY_AND_DISK)


def _price_data(spark: SparkSession, root: str) -> tuple[M.PriceData, dict[str, float]]:
    ledger, clean, medians = _cleaned(spark, root)
    rows = _spread(spark, train_test_split(clean))
    # Cleaning leaves the category columns untouched, so their vocabulary comes from the raw ledger.
    return M.PriceData(rows, fit_one_hot(ledger)), medians


@dataclass
class PriceModels:
    data: M.PriceData
    medians: dict[str, float]
    linear: M.LinearModel
    tree: object
    forest: object

    def scored(self) -> dict[str, DataFrame]:
        return {"linear": M.price_linear_scores(self.data, self.linear),
                "tree": M.tree_scores(self.data, self.tree),
                "forest": M.tree_scores(self.data, self.forest)}

    def models(self) -> dict:
        return {"linear": self.linear, "tree": self.tree, "forest": self.forest}

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the models, what scoring needs besides them, and their grades; return the grades."""
        board = write_table(M.model_leaderboard(M.regression_metrics_with_mean(self.scored())), os.path.join(path, "leaderboard"))
        grades = spark.read.parquet(board)
        M.save_price_models(self.models(), self.data.spec, self.medians, grades.where("best").first()["model"], path, spark)
        self.data.rows.unpersist()
        return grades


def _fit_all(spark: SparkSession, root: str) -> PriceModels:
    data, medians = _price_data(spark, root)
    return PriceModels(data, medians, M.fit_price_linear(data), M.fit_price_tree(data), M.fit_price_forest(data))


def saved_models(spark: SparkSession, root: str, job: str, train: Callable[[str], object]) -> str:
    """The folder of the models that ``job`` last saved for the tables under ``root``; trains them if there are none.

    Models are found again if ``spark.attar.outputDir`` is set. ``train(path)`` writes
    them to a new folder, which counts only once it is complete.
    """
    log = os.path.join(state_dir(spark, job, root), "saved")
    try:
        return spark.read.parquet(log).orderBy(F.desc("saved_at")).first()["path"]
    except AnalysisException:  # none saved yet
        path = new_run_dir(spark, job)
        train(path)
        spark.createDataFrame([(path,)], "path string").withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log)
        return path


def _saved_price_models(spark: SparkSession, root: str) -> M.SavedPriceModels:
    path = saved_models(spark, root, "price_models", lambda path: _fit_all(spark, root).save(spark, path))
    return M.load_price_models(path, spark)


def price_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the scaled least-squares price model, persist it, and score every ledger row."""
    data, _ = _price_data(spark, root)
    model = M.fit_price_linear(data)
    model.save(os.path.join(new_run_dir(spark, "price_linear"), "model"), spark)
    return M.price_linear_scores(data, model)


def price_tree_model(spark: SparkSession, root: str) -> DataFrame:
    data, _ = _price_data(spark, root)
    return M.tree_scores(data, M.fit_price_tree(data))


def price_forest_model(spark: SparkSession, root: str) -> DataFrame:
    data, _ = _price_data(spark, root)
    return M.tree_scores(data, M.fit_price_forest(data))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.regression_metrics(_fit_all(spark, root).scored())


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return M.model_leaderboard(M.regression_metrics_with_mean(_fit_all(spark, root).scored()))


def train_price_models(spark: SparkSession, root: str) -> DataFrame:
    """End to end: clean, encode, split, fit three models, evaluate, grade, and save models and grades."""
    return _fit_all(spark, root).save(spark, new_run_dir(spark, "price_models"))


def _profit_rows(spark: SparkSession, root: str) -> DataFrame:
    _, clean, _ = _cleaned(spark, root)
    rows = planning.order_profit(clean, keep=[t for t in M.PROFIT_TERMS if t != "is_wholesale"])
    return _spread(spark, rows)


def profit_linear_model(spark: SparkSession, root: str) -> DataFrame:
    model, r2 = M.fit_profit_linear(_profit_rows(spark, root))
    return M.profit_model_table(model, r2, spark)


def break_even_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Compute the break-even baseline and store it as the planning baseline table."""
    clean = profiling.clean_ledger(ShopTables(spark, root).ledger)
    baseline = planning.break_even_analysis(planning.order_profit(clean))
    return spark.read.parquet(write_table(baseline, os.path.join(new_run_dir(spark, "baseline"), "baseline")))


def train_profit_model(spark: SparkSession, root: str) -> DataFrame:
    """Cost each order, fit the profit regression, compute baseline and scenarios, and save them."""
    rows = _profit_rows(spark, root)
    model, r2 = M.fit_profit_linear(rows)
    baseline = planning.break_even_analysis(rows)
    out = new_run_dir(spark, "profit_model")
    paths = M.model_paths(out)
    model.save(paths["profit_linear"], spark)
    stored = spark.read.parquet(write_table(baseline, paths["baseline"]))
    scenarios = planning.profit_scenarios(ShopTables(spark, root).profit_targets, stored)
    stored_s = spark.read.parquet(write_table(scenarios, paths["scenarios"]))
    ok = stored_s.agg(F.count_if(F.col("status") == "ok").alias("scenarios"))
    return (stored.crossJoin(ok)
            .select(F.lit(r2).cast("double").alias("r2"), F.lit(model.info["rows"]).cast("long").alias("rows"),
                    "avg_profit", "margin", "break_even_monthly", "scenarios"))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save all models, the baseline and the scenarios to a new path, reload them and compare."""
    fitted = _fit_all(spark, root)
    rows = _profit_rows(spark, root)
    profit_model, _ = M.fit_profit_linear(rows)
    baseline = planning.break_even_analysis(rows)
    scenarios = planning.profit_scenarios(ShopTables(spark, root).profit_targets, baseline)
    out = new_run_dir(spark, "roundtrip")
    paths = M.model_paths(out)
    all_rows, results = fitted.data.rows, []
    M.save_price_models(fitted.models(), fitted.data.spec, fitted.medians, "linear", out, spark)
    saved = M.load_price_models(out, spark)
    reloaded = M.PriceData(all_rows, saved.spec)  # encodes the rows with the saved vocabulary
    for name, model in fitted.models().items():
        score = M.price_linear_scores if name == "linear" else lambda data, m: M.tree_scores(data, m, all_rows)
        results.append((f"price_{name}", all_rows.count(), M.predictions_identical(
            score(fitted.data, model), score(reloaded, saved.model(name)), ROW_ID)))
    profit_model.save(paths["profit_linear"], spark)
    again = M.load_model("linear", paths["profit_linear"], spark)
    keyed = rows.select(*ROW_ID, *M.PROFIT_TERMS)
    same = M.predictions_identical(keyed.select(*ROW_ID, profit_model.predict().alias("prediction")),
                                   keyed.select(*ROW_ID, again.predict().alias("prediction")), ROW_ID)
    results.append(("profit_linear", keyed.count(), same))
    for key, table in (("baseline", baseline), ("scenarios", scenarios)):
        written = spark.read.parquet(write_table(table, paths[key]))
        results.append((key, written.count(), M.same_values(table, written)))
    return spark.createDataFrame(results, "artifact string, rows_checked bigint, identical boolean")


def score_order_prices(spark: SparkSession, root: str) -> DataFrame:
    """Predict each quote request's order total with the best saved price model."""
    t = ShopTables(spark, root)
    return M.score_order_rows(M.order_request_rows(t.price_requests, t.catalog), _saved_price_models(spark, root))


def answer_price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every price request from the saved price models and the catalog's mean prices."""
    t = ShopTables(spark, root)
    return M.answer_price_requests(t.price_requests, t.catalog, _saved_price_models(spark, root))


def score_product_prices(spark: SparkSession, root: str) -> DataFrame:
    """Score catalog products with a five-feature price model.

    The model is fitted here on the catalog itself (price on the encoded type and
    the stock level), standing in for a model supplied by the caller; scoring
    fills the documented defaults for the features a product lacks.
    """
    catalog = ShopTables(spark, root).catalog.withColumn("_type", F.lower(F.trim("type")))
    indexer = StringIndexer(inputCol="_type", outputCol="category_encoded", handleInvalid="keep").fit(catalog)
    products = indexer.transform(catalog).withColumn("stock_level", F.col("stock").cast("double"))
    training = M.product_price_features(products).where(F.col("unit_price").isNotNull())
    model = LinearRegression(featuresCol="features", labelCol="unit_price", regParam=0.0).fit(training)
    return (M.score_product_prices(products, model)
            .select("product_id", *M.PRODUCT_PRICE_FEATURES, F.col("prediction").alias("predicted_price")))


def _shop_profit_features(spark: SparkSession, root: str) -> DataFrame:
    """One checkpointed row for each region and month, so that fitting and scoring read the orders once."""
    t = ShopTables(spark, root)
    checkpoint_root(spark)
    return M.shop_profit_features(t.shop_orders, t.catalog, t.shoppers).checkpoint()


def _train_shop_profit(spark: SparkSession, features: DataFrame, path: str) -> None:
    M.fit_scaled_linear(features, M.SHOP_PROFIT_TERMS, "profit_per_order").save(path, spark)


def train_shop_profit_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the model of profit per order; return every region and month with the saved model's prediction."""
    features = _shop_profit_features(spark, root)
    if features.isEmpty():
        return features.withColumn("predicted_profit", F.lit(None).cast("double"))
    path = new_run_dir(spark, "shop_profit_model")
    _train_shop_profit(spark, features, path)
    return features.withColumn("predicted_profit", M.LinearModel.load(path, spark).predict())


def profit_plan_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Scenario plans from the profit per order that the saved shop profit model expects in the newest month."""
    t = ShopTables(spark, root)
    features = _shop_profit_features(spark, root)
    live = kpis.business_metrics(t.shop_orders, t.catalog)
    if features.isEmpty():
        return planning.profit_plan_with_model(t.profit_targets, live)
    path = saved_models(spark, root, "shop_profit_model", lambda path: _train_shop_profit(spark, features, path))
    expected = M.expected_order_profit(features, M.LinearModel.load(path, spark))
    return planning.profit_plan_with_model(t.profit_targets, live, expected)
