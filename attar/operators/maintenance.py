"""Batch edits of the catalog and the customer table.

Changes arrive as rows ``(change_id, batch_id, seq, op, key, fields...)`` and
apply in (batch_id, seq) order; a NULL field means "not supplied". Every job
returns the new table and a status per change, and never edits a table in
place.

Ordering within one key is resolved without holding a key's whole history in
one task: per-key aggregates use ``min``/``max_by`` (map-side combined), and
the one truly sequential question (did the key exist just before this
change?) is answered in two levels: within chunks of at most ``chunk_rows``
consecutive changes of a key in one batch, then across the per-chunk
summaries of the key. A key that collects a third of all changes is thus
split into bounded pieces, and its second level holds one row per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"
ORDER = ["batch_id", "seq"]


@dataclass(frozen=True)
class TableSpec:
    """Key column, value columns, and defaults for values an insert does not supply."""

    key: str
    fields: tuple[str, ...]
    insert_defaults: dict = field(default_factory=dict)


# Product inserts without price or stock get 0 for both.
PRODUCTS = TableSpec("product_id", ("name", "brand", "size", "unit_price", "type", "stock"),
                     {"unit_price": 0.0, "stock": 0})
CUSTOMERS = TableSpec("customer_id", ("name", "country", "region", "city"))


def _pos() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _inserted_value(spec: TableSpec, f: str, col: Column) -> Column:
    return F.coalesce(col, F.lit(spec.insert_defaults[f])) if f in spec.insert_defaults else col


def insert_rows(table: DataFrame, changes: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Apply the 'insert' changes: first insert of a new key wins; returns (new table, statuses)."""
    k = spec.key
    ins = changes.where(F.col("op") == INSERT)
    first = (ins.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(_pos()).alias("_first")))
    known = table.select(k).distinct().withColumn("_exists", F.lit(True))
    st = ins.join(known, k, "left").join(first, k, "left")
    status = (F.when(F.col(k).isNull(), "invalid_key").when(F.col("_exists"), "duplicate")
              .when(_pos() == F.col("_first"), "inserted").otherwise("duplicate"))
    st = st.withColumn("status", status)
    new_rows = st.where(F.col("status") == "inserted").select(
        k, *[_inserted_value(spec, f, F.col(f)).cast(table.schema[f].dataType).alias(f) for f in spec.fields])
    return table.unionByName(new_rows), st.select("change_id", k, "status")


def update_rows(table: DataFrame, changes: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Apply the 'update' changes field by field (later patches win); returns (new table, statuses)."""
    k = spec.key
    upd = changes.where(F.col("op") == UPDATE)
    patch = (upd.where(F.col(k).isNotNull()).groupBy(k)
             .agg(*[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), _pos())).alias(f"_p_{f}") for f in spec.fields]))
    new_table = (table.join(patch, k, "left")
                 .select(k, *[F.coalesce(F.col(f"_p_{f}"), F.col(f)).alias(f) for f in spec.fields]))
    known = table.select(k).distinct().withColumn("_exists", F.lit(True))
    statuses = (upd.join(known, k, "left")
                .select("change_id", k, F.when(F.col("_exists"), "updated").otherwise("not_found").alias("status")))
    return new_table, statuses


def delete_rows(table: DataFrame, changes: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Apply the 'delete' changes without cascading; returns (new table, statuses)."""
    k = spec.key
    dels = changes.where(F.col("op") == DELETE)
    known = table.select(k).distinct().withColumn("_exists", F.lit(True))
    statuses = (dels.join(known, k, "left")
                .select("change_id", k, F.when(F.col("_exists"), "deleted").otherwise("not_found").alias("status")))
    gone = dels.where(F.col(k).isNotNull()).select(k).distinct()
    return table.join(gone, k, "left_anti"), statuses


def apply_changes(table: DataFrame, changes: DataFrame, spec: TableSpec,
                  chunk_rows: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Apply mixed insert / update / delete changes in (batch_id, seq) order.

    Statuses: 'invalid_op' for any other op text, 'invalid_key' for a NULL
    key, 'duplicate' for an insert of an existing key, 'not_found' for an
    update or delete of a missing key, else 'applied'. Returns (new table,
    statuses with change_id, batch_id, seq, key, op, status).
    """
    k = spec.key
    valid = F.col("op").isin(INSERT, UPDATE, DELETE)
    seqd = changes.where(valid & F.col(k).isNotNull())
    # True after an insert (the key exists afterwards), False after a delete, NULL for an update.
    marker = F.when(F.col("op") == INSERT, F.lit(True)).when(F.col("op") == DELETE, F.lit(False))
    # Rows are cut into chunks of at most ``chunk_rows`` consecutive changes of a key within a batch.
    seqd = seqd.withColumn("_ev", marker).withColumn("_chunk", F.floor(F.col("seq") / chunk_rows))
    group = [k, "batch_id", "_chunk"]
    # Level 1: last marker before each row within its chunk.
    in_chunk = Window.partitionBy(*group).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seqd = seqd.withColumn("_before_in_chunk", F.last("_ev", ignorenulls=True).over(in_chunk))
    # Level 2: one summary row per chunk holding its last marker (NULL if none); a window over
    # a key's chunk summaries carries the latest earlier marker into each chunk.
    per_chunk = (seqd.groupBy(*group)
                 .agg(F.max_by("_ev", F.when(F.col("_ev").isNotNull(), F.col("seq"))).alias("_chunk_last")))
    across = Window.partitionBy(k).orderBy("batch_id", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    latest_prior = (per_chunk.withColumn("_prior", F.last("_chunk_last", ignorenulls=True).over(across))
                    .select(*group, "_prior"))
    known = table.select(k).distinct().withColumn("_in_table", F.lit(True))
    seqd = (seqd.join(latest_prior, group, "left").join(known, k, "left")
            .withColumn("_existed", F.coalesce("_before_in_chunk", "_prior", "_in_table", F.lit(False))))
    op, existed = F.col("op"), F.col("_existed")
    seq_status = (F.when(op == INSERT, F.when(existed, "duplicate").otherwise("applied"))
                  .otherwise(F.when(existed, "applied").otherwise("not_found")))
    seqd = seqd.withColumn("status", seq_status)
    bad = (changes.where(~valid | F.col(k).isNull())
           .withColumn("status", F.when(~valid | F.col("op").isNull(), "invalid_op").otherwise("invalid_key")))
    cols = ["change_id", "batch_id", "seq", k, "op", "status"]
    statuses = seqd.select(*cols).unionByName(bad.select(*cols))

    applied = seqd.where(F.col("status") == "applied")
    fields = list(spec.fields)
    last_insert = (applied.where(op == INSERT).groupBy(k)
                   .agg(F.max_by(F.struct(*[F.col(f) for f in fields], *[F.col(c) for c in ORDER]), _pos())
                        .alias("_ins")))
    updates = (applied.where(op == UPDATE).join(last_insert.select(k, "_ins"), k, "left")
               .where(F.col("_ins").isNull() | (_pos() > F.struct(F.col("_ins.batch_id"), F.col("_ins.seq")))))
    patch = (updates.groupBy(k)
             .agg(*[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), _pos())).alias(f"_p_{f}") for f in fields]))
    final = seqd.groupBy(k).agg(F.max_by("_ev", F.when(F.col("_ev").isNotNull(), _pos())).alias("_last_ev"))
    base = table.select(k, *[F.col(f).alias(f"_t_{f}") for f in fields], F.lit(True).alias("_in_table"))
    state = (base.join(last_insert, k, "full_outer").join(patch, k, "left").join(final, k, "left")
             .where(F.coalesce("_last_ev", "_in_table", F.lit(False))))
    values = [F.coalesce(F.col(f"_p_{f}"),
                         F.when(F.col("_ins").isNotNull(), _inserted_value(spec, f, F.col(f"_ins.{f}")))
                         .otherwise(F.col(f"_t_{f}"))).cast(table.schema[f].dataType).alias(f) for f in fields]
    return state.select(k, *values), statuses


def duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row (empty for a valid table)."""
    return table.groupBy(key).count().where(F.col("count") > 1)


def _insert_status_sql(changes: str, table: str, key: str) -> str:
    return f"""
SELECT change_id, {key},
       CASE WHEN {key} IS NULL THEN 'invalid_key'
            WHEN {key} IN (SELECT {key} FROM {table}) THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY {key} ORDER BY batch_id, seq) = 1 THEN 'inserted'
            ELSE 'duplicate' END AS status
FROM {changes} WHERE op = 'insert'
"""


def _delete_status_sql(changes: str, table: str, key: str) -> str:
    return f"""
SELECT change_id, {key},
       CASE WHEN {key} IN (SELECT {key} FROM {table}) THEN 'deleted' ELSE 'not_found' END AS status
FROM {changes} WHERE op = 'delete'
"""


def _update_table_sql(changes: str, table: str, spec: TableSpec) -> str:
    k = spec.key
    patches = ", ".join(f"arg_max({f}, [batch_id, seq]) FILTER (WHERE {f} IS NOT NULL) AS p_{f}" for f in spec.fields)
    values = ", ".join(f"coalesce(p.p_{f}, t.{f}) AS {f}" for f in spec.fields)
    return f"""
WITH p AS (SELECT {k}, {patches} FROM {changes} WHERE op = 'update' AND {k} IS NOT NULL GROUP BY {k})
SELECT t.{k}, {values} FROM {table} t LEFT JOIN p ON t.{k} = p.{k}
"""


INSERT_PRODUCTS_SQL = _insert_status_sql("product_changes", "catalog", "product_id")
INSERT_CUSTOMERS_SQL = _insert_status_sql("shopper_changes", "shoppers", "customer_id")
DELETE_PRODUCTS_SQL = _delete_status_sql("product_changes", "catalog", "product_id")
DELETE_CUSTOMERS_SQL = _delete_status_sql("shopper_changes", "shoppers", "customer_id")
UPDATE_PRODUCTS_SQL = _update_table_sql("product_changes", "catalog", PRODUCTS)
UPDATE_CUSTOMERS_SQL = _update_table_sql("shopper_changes", "shoppers", CUSTOMERS)
