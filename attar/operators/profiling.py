"""Profiling and cleaning of the sales ledger, as done before model training.

Medians and quartiles are exact and interpolate between the two middle values
(see ``attar.operators.quantiles``); they are computed when the frame is built. The
``approx_*`` variants take a single pass with ``percentile_approx`` instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attar.operators.quantiles import exact_quantiles
from attar.sources.tables import LEDGER_COLUMNS

# The ledger's numeric model features, in model order.
NUMERIC_FEATURES = ["total_quantity", "oil_quantity", "splash_quantity", "boxed_quantity",
                    "oil_price", "splash_price", "boxed_price", "shipping_cost"]
PRICE_COLUMNS = ["oil_price", "splash_price", "boxed_price"]
QUANTITY_COLUMNS = ["oil_quantity", "splash_quantity", "boxed_quantity"]
SIZE_FILL = "Not Specified"
PICK_UP, DELIVERY = "Pick Up", "Delivery"


def ledger_medians(ledger: DataFrame) -> DataFrame:
    """One row: the median of each family price and of delivery shipping cost."""
    delivery_cost = F.when(F.col("shipping_method") == DELIVERY, F.col("shipping_cost"))
    return _one_row(ledger, {**{f"{c}_median": F.col(c) for c in PRICE_COLUMNS}, "delivery_shipping_median": delivery_cost}, [0.5], "[0]")


def _one_row(rows: DataFrame, measures: dict[str, Column], shares: list[float], part: str = "") -> DataFrame:
    """The exact quantiles of each measure as one row of arrays, or of their ``part``."""
    found = exact_quantiles(rows, measures, shares)
    row = rows.sparkSession.createDataFrame([tuple(found[m] for m in measures)], ", ".join(f"`{m}` array<double>" for m in measures))
    return row.select(*[F.expr(f"`{m}`{part}").alias(m) for m in measures])


def _fill_constants_cols() -> dict[str, Column]:
    cols = {"oil_size": F.coalesce(F.col("oil_size"), F.lit(SIZE_FILL))}
    cols.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in QUANTITY_COLUMNS})
    return cols


def fill_constants(ledger: DataFrame) -> DataFrame:
    """Missing oil size becomes 'Not Specified'; missing family quantities become 0."""
    cols = _fill_constants_cols()
    return ledger.select("order_id", "received_at", *[cols[c].alias(c) for c in ["oil_size"] + QUANTITY_COLUMNS])


FILL_CONSTANTS_SQL = """
SELECT order_id, received_at, coalesce(oil_size, 'Not Specified') AS oil_size,
       coalesce(oil_quantity, 0.0) AS oil_quantity, coalesce(splash_quantity, 0.0) AS splash_quantity,
       coalesce(boxed_quantity, 0.0) AS boxed_quantity
FROM ledger
"""


def _shipping_col() -> Column:
    return (F.when(F.col("shipping_method") == PICK_UP, F.lit(0.0))
            .otherwise(F.coalesce(F.col("shipping_cost"), F.col("delivery_shipping_median"))))


def impute_medians(ledger: DataFrame) -> DataFrame:
    """Missing family unit prices become their column's exact median."""
    med = F.broadcast(ledger_medians(ledger))  # one row
    return ledger.crossJoin(med).select(
        "order_id", "received_at", *[F.coalesce(F.col(c), F.col(f"{c}_median")).alias(c) for c in PRICE_COLUMNS])


IMPUTE_MEDIANS_SQL = """
WITH m AS (SELECT median(oil_price) AS mo, median(splash_price) AS ms, median(boxed_price) AS mb FROM ledger)
SELECT order_id, received_at, coalesce(oil_price, mo) AS oil_price, coalesce(splash_price, ms) AS splash_price,
       coalesce(boxed_price, mb) AS boxed_price
FROM ledger, m
"""


def impute_shipping_cost(ledger: DataFrame) -> DataFrame:
    """Pick-up costs 0; other missing costs become the median delivery cost."""
    med = F.broadcast(ledger_medians(ledger).select("delivery_shipping_median"))
    return ledger.crossJoin(med).select("order_id", "received_at", "shipping_method",
                                        _shipping_col().alias("shipping_cost"))


IMPUTE_SHIPPING_COST_SQL = """
WITH m AS (SELECT median(shipping_cost) FILTER (WHERE shipping_method = 'Delivery') AS md FROM ledger)
SELECT order_id, received_at, shipping_method,
       CASE WHEN shipping_method = 'Pick Up' THEN 0.0 ELSE coalesce(shipping_cost, md) END AS shipping_cost
FROM ledger, m
"""


def clean_ledger(ledger: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """The ledger with sizes and quantities filled and prices and shipping costs imputed.

    One output row per input row; medians come from the uncleaned ledger.
    ``medians`` may hold a precomputed :func:`ledger_medians` row, so jobs that
    read the cleaned rows several times compute the medians once.
    """
    med = F.broadcast(medians if medians is not None else ledger_medians(ledger))  # one row
    cols = _fill_constants_cols()
    cols.update({c: F.coalesce(F.col(c), F.col(f"{c}_median")) for c in PRICE_COLUMNS})
    cols["shipping_cost"] = _shipping_col()
    return ledger.crossJoin(med).select(*[cols.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


CLEAN_LEDGER_SQL = """
WITH m AS (SELECT median(oil_price) AS mo, median(splash_price) AS ms, median(boxed_price) AS mb,
                  median(shipping_cost) FILTER (WHERE shipping_method = 'Delivery') AS md FROM ledger)
SELECT order_id, order_date, order_type, total_price, total_quantity,
       coalesce(oil_quantity, 0.0) AS oil_quantity, coalesce(oil_size, 'Not Specified') AS oil_size,
       coalesce(oil_price, mo) AS oil_price, coalesce(splash_quantity, 0.0) AS splash_quantity,
       coalesce(splash_price, ms) AS splash_price, coalesce(boxed_quantity, 0.0) AS boxed_quantity,
       coalesce(boxed_price, mb) AS boxed_price, payment_method, shipping_method,
       CASE WHEN shipping_method = 'Pick Up' THEN 0.0 ELSE coalesce(shipping_cost, md) END AS shipping_cost,
       received_at
FROM ledger, m
"""


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, Spark type name, null count, and the row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_n{i}").alias("nulls"))
               for i, f in enumerate(fields)]
    return (counts.select("_rows", F.inline(F.array(*entries)))
            .select("position", "column_name", "data_type", "nulls", F.col("_rows").alias("rows")))


def duplicate_rows(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table: rows, distinct compared tuples and rows repeating an earlier row.

    ``tables`` maps a name to (DataFrame, columns compared). Nulls compare equal.
    """
    out = None
    for name, (df, cols) in tables.items():
        per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        one = per.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows"))
        one = one.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
        out = one if out is None else out.unionByName(one)
    return out


DUPLICATE_ROWS_SQL = """
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'ledger', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ledger)) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ledger)) AS BIGINT)
FROM ledger
"""


def _pair_corr(a: str, b: str) -> Column:
    """Pearson r over rows where both are non-null; NULL below two rows or for a constant side."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def feature_pattern_sums(clean: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per pattern of present features (at most 2^k rows): row count, mean-shifted sums and
    cross products, and each feature's minimum and maximum.

    A few dozen plain sums per row, so the pass stays inside generated code.
    """
    k = len(features)
    means = clean.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)])
    d = [F.coalesce(F.col(c) - F.col(f"m{i}"), F.lit(0.0)) for i, c in enumerate(features)]
    pattern = sum((F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(features)),
                  F.lit(0))
    return (clean.crossJoin(F.broadcast(means))  # one row of means
            .groupBy(pattern.alias("pattern"))
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(d[i]).alias(f"s{i}") for i in range(k)],
                 *[F.sum(d[i] * d[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)],
                 *[F.min(c).alias(f"lo{i}") for i, c in enumerate(features)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(features)]))


def _pair_r(rows: list, i: int, j: int) -> float | None:
    """Pearson r of features i and j over the patterns holding both; None if undefined."""
    mask = (1 << i) | (1 << j)
    held = [r for r in rows if r["pattern"] & mask == mask]
    n = sum(r["n"] for r in held)
    if n < 2:
        return None
    lo_i, hi_i = min(r[f"lo{i}"] for r in held), max(r[f"hi{i}"] for r in held)
    lo_j, hi_j = min(r[f"lo{j}"] for r in held), max(r[f"hi{j}"] for r in held)
    if lo_i == hi_i or lo_j == hi_j:
        return None
    if i == j:
        return 1.0
    sa, sb = sum(r[f"s{i}"] for r in held), sum(r[f"s{j}"] for r in held)
    saa, sbb = sum(r[f"p{i}_{i}"] for r in held), sum(r[f"p{j}_{j}"] for r in held)
    sab = sum(r[f"p{min(i, j)}_{max(i, j)}"] for r in held)
    va, vb = saa - sa * sa / n, sbb - sb * sb / n
    if va <= 0 or vb <= 0:
        return None
    return (sab - sa * sb / n) / math.sqrt(va * vb)


def correlation_matrix(clean: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair of features (diagonal included), long form.

    Each pair uses the rows where both features are present; NULL when a pair has
    fewer than two such rows or a side is constant on them. The data pass is
    :func:`feature_pattern_sums`; its result has at most 2^k rows however large
    the input, and the k x k coefficients are read off it directly.
    """
    rows = [r.asDict() for r in feature_pattern_sums(clean, features).collect()]
    k = len(features)
    out = [(features[a], features[b], _pair_r(rows, min(a, b), max(a, b))) for a in range(k) for b in range(k)]
    return clean.sparkSession.createDataFrame(out, "feature_a string, feature_b string, r double")


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"covar_samp({a}, {b}) FILTER (WHERE {both}) / "
            f"nullif(stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both}), 0)")


CORRELATION_MATRIX_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + (f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END" if a == b else _corr_sql(*sorted([a, b], key=NUMERIC_FEATURES.index)))
    + " AS r FROM c"
    for a in NUMERIC_FEATURES for b in NUMERIC_FEATURES)


def _iqr(clean: DataFrame, features: list[str], exact: bool, accuracy: int) -> DataFrame:
    shares = [0.25, 0.75]
    bounds = (_one_row(clean, {f"q_{c}": F.col(c) for c in features}, shares) if exact
              else clean.agg(*[F.percentile_approx(F.col(c), shares, accuracy).alias(f"q_{c}") for c in features]))
    counted = clean.crossJoin(F.broadcast(bounds)).agg(  # one row of bounds
        *[F.first(f"q_{c}").alias(f"q_{c}") for c in features],
        *[F.count_if((F.col(c) < F.col(f"q_{c}")[0] - 1.5 * (F.col(f"q_{c}")[1] - F.col(f"q_{c}")[0]))
                     | (F.col(c) > F.col(f"q_{c}")[1] + 1.5 * (F.col(f"q_{c}")[1] - F.col(f"q_{c}")[0])))
          .alias(f"o_{c}") for c in features])
    entries = []
    for c in features:
        q1, q3 = F.col(f"q_{c}")[0], F.col(f"q_{c}")[1]
        iqr = q3 - q1
        entries.append(F.struct(F.lit(c).alias("feature"), q1.cast("double").alias("q1"), q3.cast("double").alias("q3"),
                                (q1 - 1.5 * iqr).alias("low"), (q3 + 1.5 * iqr).alias("high"),
                                F.col(f"o_{c}").alias("outliers")))
    return counted.select(F.inline(F.array(*entries)))


def iqr_outliers(clean: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per feature: exact quartiles, 1.5 x IQR fences and the count of values beyond them."""
    return _iqr(clean, features, exact=True, accuracy=0)


IQR_OUTLIERS_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + "),\nq AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in NUMERIC_FEATURES
) + " FROM c)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c}_q1 AS q1, {c}_q3 AS q3, {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS low, "
    f"{c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS high, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM c WHERE {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
    f"OR {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1)) AS outliers FROM q"
    for c in NUMERIC_FEATURES)


def approx_iqr_outliers(clean: DataFrame, features: list[str] = NUMERIC_FEATURES,
                        accuracy: int = 10000) -> DataFrame:
    """As :func:`iqr_outliers`, with quartiles from ``percentile_approx`` (rank error about 1/accuracy)."""
    return _iqr(clean, features, exact=False, accuracy=accuracy)


def approx_ledger_medians(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate medians of the family prices and delivery cost, with exact value counts."""
    delivery_cost = F.when(F.col("shipping_method") == DELIVERY, F.col("shipping_cost"))
    measures = [(c, F.col(c)) for c in PRICE_COLUMNS] + [("delivery_shipping_cost", delivery_cost)]
    wide = ledger.agg(*[F.count(v).alias(f"n_{m}") for m, v in measures],
                      *[F.percentile_approx(v, 0.5, accuracy).alias(f"m_{m}") for m, v in measures])
    entries = [F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").alias("n"),
                        F.col(f"m_{m}").cast("double").alias("median")) for m, _ in measures]
    return wide.select(F.inline(F.array(*entries)))


def target_correlations(clean: DataFrame, features: list[str] = NUMERIC_FEATURES,
                        label: str = "total_price") -> DataFrame:
    """Features ranked by absolute correlation with the label, with a strength grade."""
    wide = clean.agg(*[F.abs(_pair_corr(c, label)).alias(c) for c in features])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("abs_r")) for c in features]
    long = wide.select(F.inline(F.array(*entries)))
    strength = F.when(F.col("abs_r") > 0.7, "Strong").when(F.col("abs_r") > 0.4, "Moderate").otherwise("Weak")
    # Eight rows, so numbering them in one window is free.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("abs_r"), F.asc("feature"))).cast("int")
    return long.select(rank.alias("rank"), "feature", "abs_r", strength.alias("strength"))


TARGET_CORRELATIONS_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + "),\nr AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, abs({_corr_sql(c, 'total_price')}) AS abs_r FROM c" for c in NUMERIC_FEATURES
) + """)
SELECT CAST(row_number() OVER (ORDER BY abs_r DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, abs_r,
       CASE WHEN abs_r > 0.7 THEN 'Strong' WHEN abs_r > 0.4 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM r
"""


def target_dispersion(ledger: DataFrame, label: str = "total_price") -> DataFrame:
    """Min, max, mean, sample deviation, coefficient of variation and max/min of the order total."""
    y = F.col(label)
    return (ledger.agg(F.min(y).alias("min"), F.max(y).alias("max"), F.avg(y).alias("mean"),
                       F.stddev_samp(y).alias("std"))
            .select("min", "max", "mean", "std", F.try_divide(F.col("std"), F.col("mean")).alias("cv"),
                    F.try_divide(F.col("max"), F.col("min")).alias("ratio")))


TARGET_DISPERSION_SQL = """
SELECT min(total_price) AS min, max(total_price) AS max, avg(total_price) AS mean,
       stddev_samp(total_price) AS std, stddev_samp(total_price) / nullif(avg(total_price), 0) AS cv,
       max(total_price) / nullif(min(total_price), 0) AS ratio
FROM ledger
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM ledger"
    for i, (c, t) in enumerate(zip(LEDGER_COLUMNS, [
        "string", "timestamp_ntz", "string", "double", "double", "double", "string", "double", "double",
        "double", "double", "double", "string", "string", "double", "timestamp_ntz"])))
