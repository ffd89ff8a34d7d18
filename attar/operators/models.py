"""Price and profit models: fitting, scoring, evaluation and persistence.

Least squares is solved from the normal equations. One distributed aggregate
computes the Gram matrix ``Z'Z`` and ``Z'y`` of the standardized features (a
(p+1) x (p+1) matrix, sized by the feature count, not by the data); the
driver solves that small system with a minimum-norm least-squares solver, so
exactly collinear features (the ledger's total quantity is the sum of the
three family quantities) still give the unique least-squares predictions.
Scoring is a column expression, so it stays inside whole-stage code
generation. Trees and forests are MLlib estimators.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attar.functions import money_sum, round_half_even
from attar.operators.features import OneHotSpec, ROW_ID, fit_one_hot, scaled, train_test_split
from attar.operators.kpis import CostModel
from attar.operators.pricing import price_quotes
from attar.operators.sales import with_order_day

LABEL = "total_price"


@dataclass
class LinearModel:
    """An ordinary least-squares fit: ``intercept + sum(coef * x)`` over named input columns.

    ``means`` / ``stds`` (optional) standardize each input first, as fitted on
    the training rows; a feature with zero deviation contributes nothing.
    """

    terms: list[str]
    coefficients: list[float]
    intercept: float
    means: list[float] | None = None
    stds: list[float] | None = None
    info: dict = field(default_factory=dict)

    def inputs(self, exprs: dict[str, Column] | None = None) -> list[Column]:
        cols = [exprs[t] if exprs and t in exprs else F.col(t) for t in self.terms]
        if self.means is None:
            return cols
        return [F.coalesce(scaled(c, F.lit(m), F.lit(s)), F.lit(0.0)) for c, m, s in zip(cols, self.means, self.stds)]

    def predict(self, exprs: dict[str, Column] | None = None) -> Column:
        out = F.lit(self.intercept)
        for c, b in zip(self.inputs(exprs), self.coefficients):
            out = out + F.lit(b) * c
        return out

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the model as a one-row JSON document (a Spark text file) under ``path``."""
        doc = json.dumps({"terms": self.terms, "coefficients": self.coefficients, "intercept": self.intercept,
                          "means": self.means, "stds": self.stds, "info": self.info})
        spark.createDataFrame([(doc,)], "model string").coalesce(1).write.mode("errorifexists").text(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> "LinearModel":
        doc = json.loads(spark.read.text(path).first()[0])
        return cls(doc["terms"], doc["coefficients"], doc["intercept"], doc["means"], doc["stds"], doc["info"])


# Sums per aggregate pass: Spark keeps an aggregate inside generated code only up to
# spark.sql.codegen.maxFields (100) buffer fields, so wide Gram matrices take several passes.
GRAM_SUMS_PER_PASS = 90


def aggregate_in_passes(rows: DataFrame, exprs: list[Column], per_pass: int = GRAM_SUMS_PER_PASS) -> dict:
    """One-row aggregates evaluated in passes of at most ``per_pass`` expressions, as one dict."""
    out = {}
    for start in range(0, len(exprs), per_pass):
        out.update(rows.agg(*exprs[start:start + per_pass]).first().asDict())
    return out


def _gram(rows: DataFrame, zs: list[Column], y: Column) -> tuple[np.ndarray, np.ndarray, int]:
    """``Z'Z`` and ``Z'y`` of the given columns (a p x p system) and the row count.

    The sums are split over passes of at most ``GRAM_SUMS_PER_PASS`` each, so
    every pass is a generated-code aggregate; callers pass persisted rows.
    """
    p = len(zs)
    sums = [F.count(F.lit(1)).alias("n")]
    sums += [F.sum(zs[i] * zs[j]).alias(f"g{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(zs[i] * y).alias(f"b{i}") for i in range(p)]
    agg = aggregate_in_passes(rows, sums)
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = agg[f"g{i}_{j}"] or 0.0
    return g, np.array([agg[f"b{i}"] or 0.0 for i in range(p)]), int(agg["n"])


def fit_least_squares(df: DataFrame, terms: list[str], label: str, exprs: dict[str, Column] | None = None,
                      rcond: float = 1e-10, prescaled: bool = False) -> LinearModel:
    """Ordinary least squares with an intercept over rows with a non-null label and features.

    Inputs on their own scales take two passes (means and deviations, then the
    Gram matrix of the centred and scaled features). Inputs that are already
    standardized (``prescaled``) take one pass over ``[1, x]``. Coefficients are
    returned in the inputs' own units.
    """
    cols = [exprs[t] if exprs and t in exprs else F.col(t) for t in terms]
    rows = df.select(*[c.cast("double").alias(f"_x{i}") for i, c in enumerate(cols)],
                     F.col(label).cast("double").alias("_y")).dropna()
    xs = [F.col(f"_x{i}") for i in range(len(terms))]
    p = len(terms)
    if prescaled:
        g, b, n = _gram(rows, [F.lit(1.0)] + xs, F.col("_y"))
        if not n:
            raise ValueError("no rows with a label and all features to fit")
        beta = np.linalg.lstsq(g, b, rcond=rcond)[0]
        return LinearModel(list(terms), [float(c) for c in beta[1:]], float(beta[0]), info={"rows": n})
    m = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("my"),
                 *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)],
                 *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(xs)]).first()
    n = m["n"]
    if not n:
        raise ValueError("no rows with a label and all features to fit")
    mu = np.array([m[f"m{i}"] for i in range(p)], dtype=float)
    sd = np.array([m[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
    unit = np.where(sd > 0, sd, 1.0)
    z = [(x - float(mu[i])) / float(unit[i]) for i, x in enumerate(xs)]
    g, b, _ = _gram(rows, z, F.col("_y") - float(m["my"]))
    beta_z = np.linalg.lstsq(g, b, rcond=rcond)[0] if p else np.zeros(0)
    coef = np.where(sd > 0, beta_z / unit, 0.0)
    intercept = float(m["my"] - float(np.dot(coef, mu)))
    return LinearModel(list(terms), [float(c) for c in coef], intercept, info={"rows": int(n)})


def r2_in_sample(df: DataFrame, model: LinearModel, label: str, exprs: dict[str, Column] | None = None) -> float | None:
    """1 - SSE/SST of ``model`` over rows with a label and a prediction."""
    scored = df.select(F.col(label).alias("_y"), model.predict(exprs).alias("_p")).dropna()
    r = scored.agg(F.sum((F.col("_y") - F.col("_p")) ** 2).alias("sse"),
                   (F.var_pop("_y") * F.count(F.lit(1))).alias("sst")).first()
    return None if not r["sst"] else 1.0 - r["sse"] / r["sst"]


# ---------------------------------------------------------------- price models

@dataclass
class PriceData:
    """Cleaned ledger rows with their train/test side and the fitted one-hot vocabulary."""

    rows: DataFrame
    spec: OneHotSpec

    @property
    def feature_exprs(self) -> dict[str, Column]:
        return dict(zip(self.spec.names, self.spec.columns()))

    @property
    def train(self) -> DataFrame:
        return self.rows.where((F.col("split") == "train") & F.col(LABEL).isNotNull())


def price_data(clean: DataFrame, seed: int = 42, test_share: float = 0.2) -> PriceData:
    """Split the cleaned ledger and fit the one-hot vocabulary on all cleaned rows."""
    return PriceData(train_test_split(clean, seed, test_share), fit_one_hot(clean))


def fit_scaled_linear(rows: DataFrame, names: list[str], label: str, exprs: dict[str, Column] | None = None) -> LinearModel:
    """Least squares on features scaled by their mean and deviation over ``rows``; a missing value counts as the mean."""
    exprs = exprs or {n: F.col(n) for n in names}
    # A mean keeps 2 buffer fields and a deviation 3, so 18 features fit one generated-code pass.
    stats = aggregate_in_passes(rows, [F.avg(exprs[n]).alias(f"m{i}") for i, n in enumerate(names)]
                                + [F.stddev_pop(exprs[n]).alias(f"s{i}") for i, n in enumerate(names)], per_pass=36)
    means = [float(stats[f"m{i}"] or 0.0) for i in range(len(names))]
    stds = [float(stats[f"s{i}"] or 0.0) for i in range(len(names))]
    scaled_exprs = {n: F.coalesce(scaled(exprs[n], F.lit(m), F.lit(s)), F.lit(0.0))
                    for n, m, s in zip(names, means, stds)}
    fit = fit_least_squares(rows, names, label, scaled_exprs, prescaled=True)
    return LinearModel(names, fit.coefficients, fit.intercept, means, stds, fit.info)


def fit_price_linear(data: PriceData) -> LinearModel:
    """Least squares of the order total on the features scaled by their training mean and deviation."""
    return fit_scaled_linear(data.train, data.spec.names, LABEL, data.feature_exprs)


def price_linear_scores(data: PriceData, model: LinearModel) -> DataFrame:
    """Every ledger row with its side, label and the linear model's prediction."""
    return data.rows.select(*ROW_ID, "split", LABEL, model.predict(data.feature_exprs).alias("prediction"))


def _assembled(data: PriceData, df: DataFrame) -> DataFrame:
    exprs = data.feature_exprs
    cols = [F.coalesce(exprs[n], F.lit(0.0)).alias(f"f{i}") for i, n in enumerate(data.spec.names)]
    base = df.select(*[c for c in df.columns], *cols)
    return VectorAssembler(inputCols=[f"f{i}" for i in range(len(cols))], outputCol="features").transform(base)


def fit_price_tree(data: PriceData, max_depth: int = 12, seed: int = 42) -> DecisionTreeRegressionModel:
    """A regression tree of the order total on the one-hot features (training rows)."""
    est = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=max_depth, seed=seed,
                                cacheNodeIds=True)
    return est.fit(_assembled(data, data.train))


def fit_price_forest(data: PriceData, trees: int = 100, max_depth: int = 8, seed: int = 42) -> RandomForestRegressionModel:
    """A random forest (bagged trees over all features) of the order total (training rows)."""
    est = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=trees, maxDepth=max_depth,
                                featureSubsetStrategy="all", seed=seed, cacheNodeIds=True, maxMemoryInMB=1024)
    return est.fit(_assembled(data, data.train))


def tree_scores(data: PriceData, model, rows: DataFrame | None = None) -> DataFrame:
    """Rows (default: the test side) with the tree model's prediction."""
    rows = rows if rows is not None else data.rows.where(F.col("split") == "test")
    scored = model.transform(_assembled(data, rows))
    return scored.select(*ROW_ID, "split", LABEL, "prediction")


def regression_metrics_with_mean(scored: dict[str, DataFrame]) -> DataFrame:
    """Per model, over test rows with label and prediction: n, MAE, MSE, R squared and the mean label."""
    out = None
    for name, df in scored.items():
        t = (df.where((F.col("split") == "test") & F.col(LABEL).isNotNull() & F.col("prediction").isNotNull())
             .select(F.col(LABEL).alias("y"), F.col("prediction").alias("p")))
        e = F.col("y") - F.col("p")
        m = t.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                  F.avg(e * e).alias("mse"), F.sum(e * e).alias("_sse"),
                  (F.var_pop("y") * F.count(F.lit(1))).alias("_sst"), F.avg("y").alias("mean_label"))
        m = m.select("model", "n", "mae", "mse",
                     (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"), "mean_label")
        out = m if out is None else out.unionByName(m)
    return out


def regression_metrics(scored: dict[str, DataFrame]) -> DataFrame:
    return regression_metrics_with_mean(scored).drop("mean_label")


def model_leaderboard(metrics_with_mean: DataFrame) -> DataFrame:
    """Grade each model by R squared, rank them, mark the best and state MAE as a percent of the mean label."""
    r2 = F.col("r2")
    grade = (F.when(r2.isNull() | (r2 < 0), "Very Poor").when(r2 < 0.3, "Poor").when(r2 < 0.7, "Fair")
             .otherwise("Good"))
    # One row per model, so the ranking window sees three rows.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("r2"), F.asc("model"))).cast("int")
    return (metrics_with_mean.select(rank.alias("rank"), "model", "r2", grade.alias("grade"),
                                     F.try_divide(F.col("mae"), F.col("mean_label")).alias("_m"))
            .select("rank", "model", "r2", "grade", (F.col("rank") == 1).alias("best"),
                    (F.col("_m") * 100).alias("mae_pct")))


# --------------------------------------------------------------- profit model

PROFIT_TERMS = ["total_quantity", "oil_price", "splash_quantity", "boxed_quantity", "shipping_cost", "is_wholesale"]


def fit_profit_linear(profit_rows: DataFrame) -> tuple[LinearModel, float | None]:
    """Unscaled least squares of order profit on six order features, and its in-sample R squared.

    ``profit_rows`` is :func:`attar.operators.planning.order_profit` carrying
    the cleaned feature columns.
    """
    rows = profit_rows.where(F.col("profit").isNotNull())
    model = fit_least_squares(rows, PROFIT_TERMS, "profit")
    return model, r2_in_sample(rows, model, "profit")


def profit_model_table(model: LinearModel, r2: float | None, spark: SparkSession) -> DataFrame:
    terms = ["intercept"] + model.terms
    coefs = [model.intercept] + model.coefficients
    rows = [(t, float(c), r2, int(model.info.get("rows", 0))) for t, c in zip(terms, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double, rows bigint")


SHOP_PROFIT_TERMS = ["avg_order_value", "orders", "customers", "orders_per_customer", "avg_catalog_price"]


def shop_profit_features(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame, costs: CostModel = CostModel()) -> DataFrame:
    """Per customer region and month of dated order rows: five features of the shop, and the profit of an order."""
    group = ["region", "month"]
    rows = (with_order_day(orders).withColumn("month", F.trunc("order_day", "month")).where("month is not null")
            .join(shoppers.select("customer_id", "region"), "customer_id", "left"))
    by_product = rows.groupBy(*group, "product_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    sold = (by_product.join(catalog.select("product_id", "unit_price"), "product_id", "left").groupBy(*group)
            .agg(F.sum("orders").alias("orders"), F.avg("unit_price").alias("avg_catalog_price"),
                 F.coalesce(money_sum(F.col("units") * F.col("unit_price")), F.lit(0.0)).alias("revenue")))
    buyers = rows.groupBy(*group).agg(F.count_distinct("customer_id").alias("customers"))
    same = F.col("s.region").eqNullSafe(F.col("b.region")) & (F.col("s.month") == F.col("b.month"))
    profit = F.lit(1 - costs.cogs_rate) * F.col("revenue") - F.lit(costs.fixed_costs)
    return (sold.alias("s").join(buyers.alias("b"), same).select("s.*", "b.customers")
            .select(*group, (F.col("revenue") / F.col("orders")).alias("avg_order_value"), "orders", "customers",
                    F.coalesce(F.try_divide(F.col("orders"), F.col("customers")), F.lit(0.0)).alias("orders_per_customer"),
                    "avg_catalog_price", (profit / F.col("orders")).alias("profit_per_order")))


def expected_order_profit(features: DataFrame, model: LinearModel) -> DataFrame:
    """One row: the model's profit per order over the regions of the newest month, each weighted by its orders."""
    newest = features.agg(F.max("month").alias("month"))
    return (features.join(F.broadcast(newest), "month").withColumn("predicted", model.predict())
            .agg(F.try_divide(F.sum(F.col("predicted") * F.col("orders")), F.sum("orders")).alias("profit_per_order")))


# ------------------------------------------------------------- persistence

def save_model(model, path: str, spark: SparkSession) -> None:
    if isinstance(model, LinearModel):
        model.save(path, spark)
    else:
        model.write().save(path)


def load_model(kind: str, path: str, spark: SparkSession):
    if kind == "linear":
        return LinearModel.load(path, spark)
    if kind == "tree":
        return DecisionTreeRegressionModel.load(path)
    if kind == "forest":
        return RandomForestRegressionModel.load(path)
    return PipelineModel.load(path)


@dataclass
class SavedPriceModels:
    """What a session needs to price orders: encoding, medians for missing values, and the best model."""

    spec: OneHotSpec
    medians: dict[str, float]
    best: str
    path: str

    def model(self, name: str | None = None):
        """A saved model by its name, the best one unless given."""
        name = name or self.best
        return load_model(name, os.path.join(self.path, f"price_{name}"), SparkSession.active())


def save_price_models(models: dict, spec: OneHotSpec, medians: dict[str, float], best: str, path: str, spark: SparkSession) -> None:
    """Write the price models under ``path`` with everything that scoring needs besides them."""
    for name, model in models.items():
        save_model(model, os.path.join(path, f"price_{name}"), spark)
    doc = json.dumps({"numeric": spec.numeric, "levels": spec.levels, "medians": medians, "best": best})
    spark.createDataFrame([(doc,)], "preparation string").coalesce(1).write.text(os.path.join(path, "preparation"))


def load_price_models(path: str, spark: SparkSession) -> SavedPriceModels:
    doc = json.loads(spark.read.text(os.path.join(path, "preparation")).first()[0])
    spec = OneHotSpec(tuple(doc["numeric"]), tuple((c, tuple(values)) for c, values in doc["levels"]))
    return SavedPriceModels(spec, doc["medians"], doc["best"], path)


def same_values(a: DataFrame, b: DataFrame) -> bool:
    """Two frames hold exactly the same multiset of rows."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def predictions_identical(a: DataFrame, b: DataFrame, keys: list[str]) -> bool:
    """Joined on ``keys``, every prediction matches exactly (NULL-safe) and no row is missing."""
    j = a.select(*keys, F.col("prediction").alias("_a")).join(
        b.select(*keys, F.col("prediction").alias("_b")), keys, "full_outer")
    return j.where(~F.col("_a").eqNullSafe(F.col("_b"))).isEmpty()


# ---------------------------------------------------------------- batch scoring

def order_request_rows(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quote requests as ledger-shaped rows; unknown products get status 'unknown_product'."""
    prices = catalog.select("product_id", F.col("unit_price").alias("_price"), F.lit(True).alias("_known"))
    q = F.coalesce(F.col("quantity"), F.lit(1)).cast("double")
    ship = F.coalesce(F.col("shipping_method"), F.lit("Delivery"))
    return (requests.join(prices, "product_id", "left")
            .select("request_id", F.when(F.col("_known"), "ok").otherwise("unknown_product").alias("status"),
                    q.alias("total_quantity"), q.alias("oil_quantity"), F.lit(0.0).alias("splash_quantity"),
                    F.lit(0.0).alias("boxed_quantity"), F.col("_price").alias("oil_price"),
                    F.lit(500.0).alias("splash_price"), F.lit(1000.0).alias("boxed_price"),
                    F.when(ship == "Delivery", F.lit(25.0)).otherwise(F.lit(0.0)).alias("shipping_cost"),
                    F.coalesce(F.col("order_type"), F.lit("Retail")).alias("order_type"),
                    F.coalesce(F.col("payment_method"), F.lit("Mobile Money")).alias("payment_method"),
                    ship.alias("shipping_method")))


def score_order_rows(rows: DataFrame, saved: SavedPriceModels) -> DataFrame:
    """Predict each 'ok' row with the best saved model, rounded to 2 decimals."""
    data, model = PriceData(rows, saved.spec), saved.model()
    if saved.best == "linear":
        scored = rows.withColumn("prediction", model.predict(data.feature_exprs))
    else:
        scored = model.transform(_assembled(data, rows)).drop("features")
    return scored.select("request_id", "status",
                         F.when(F.col("status") == "ok", round_half_even("prediction", 2)).alias("prediction"))


def answer_price_requests(requests: DataFrame, catalog: DataFrame, saved: SavedPriceModels) -> DataFrame:
    """One answer per request: from the best saved model for a product, from mean prices for a product type.

    A product counts before a type. Empty text is no product and no type. An unknown
    product gets no prices, nor does a request that names neither.
    """
    asked = requests.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("product_id", "product_type")})
    by_product = asked.where("product_id is not null")
    prices = by_product.join(catalog.select("product_id", "unit_price"), "product_id").select("request_id", "unit_price")
    null = lambda kind: F.lit(None).cast(kind)
    modelled = (score_order_rows(order_request_rows(by_product, catalog), saved).join(prices, "request_id", "left")
                .select("request_id", "status", F.lit("model").alias("source"), "unit_price",
                        F.col("prediction").alias("predicted_price"), null("int").alias("profit_margin")))
    quoted = (price_quotes(asked.where("product_id is null and product_type is not null"), catalog)
              .select("request_id", F.lit("ok").alias("status"), F.lit("type_mean").alias("source"), "unit_price",
                      F.col("total").alias("predicted_price"), F.col("margin").alias("profit_margin")))
    open_ = (asked.where("product_id is null and product_type is null")
             .select("request_id", F.lit("no_product").alias("status"), null("string").alias("source"), null("double").alias("unit_price"),
                     null("double").alias("predicted_price"), null("int").alias("profit_margin")))
    return modelled.unionByName(quoted).unionByName(open_)


PRODUCT_PRICE_FEATURES = {"category_encoded": 0.0, "demand_score": 50.0, "stock_level": 100.0,
                          "competitor_price": 0.0, "cost": 0.0}


def product_price_features(products: DataFrame, defaults: dict[str, float] = PRODUCT_PRICE_FEATURES) -> DataFrame:
    """The five product features (missing or NULL ones take their defaults) and their vector."""
    filled = products.withColumns({
        name: F.coalesce((F.col(name) if name in products.columns else F.lit(None)).cast("double"), F.lit(value))
        for name, value in defaults.items()})
    return VectorAssembler(inputCols=list(defaults), outputCol="features").transform(filled)


def score_product_prices(products: DataFrame, model, defaults: dict[str, float] = PRODUCT_PRICE_FEATURES) -> DataFrame:
    """Apply a supplied price model to the five product features, filling the documented defaults."""
    return model.transform(product_price_features(products, defaults)).drop("features")


def model_paths(root: str) -> dict[str, str]:
    return {k: os.path.join(root, k) for k in ("price_linear", "price_tree", "price_forest", "profit_linear",
                                                 "baseline", "scenarios", "leaderboard")}
