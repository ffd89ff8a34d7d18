"""Cleans a corpus of documents for training, stage by stage, and encodes what is left.

Each stage takes ``(spark, docs, root)``; its result is written as Parquet and
read again as the next stage's documents. ``root`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm import byte_bpe, decontamination, pii, quality, similarity_join, token_counts
from attar.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that every quality rule accepts."""
    return quality.keep_good(docs.select(*COLUMNS))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words.

    It is the one with the smallest id; null ids come last. Rows are told apart by
    id and text, as ids may be missing or repeated; of rows that repeat both, one
    stays. Documents without words belong to no group and all stay.
    """
    docs = docs.select(*COLUMNS)
    row = F.xxhash64("doc_id", "text")
    rows = docs.where(F.col("text").rlike(r"[^\t-\r ]")).withColumn("row", row)
    linked = similarity_join.link_documents(rows.select(F.col("row").alias("doc_id"), "text"), k=5, percent=80)
    groups = linked.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("group"), (F.count("*") > 1).alias("repeated"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "doc_id").distinct(), "row").groupBy("group").agg(first).select("first.row", F.lit(True).alias("kept"))
    marked = groups.join(kept, "row", "left").select("row", "repeated", F.coalesce("kept", F.lit(False)).alias("kept")).where("repeated or not kept")
    # Once written, the size of this short list is known, and the texts need not be shuffled to meet it while it is small.
    path = new_run_dir(spark, "near_duplicates")
    marked.write.parquet(path)
    marked = spark.read.parquet(path)
    docs = docs.withColumn("row", row)
    again = docs.join(marked.where("kept"), "row", "left_semi").groupBy("row").agg(F.min(F.struct(*COLUMNS)).alias("doc")).select("doc.*")
    return docs.join(marked, "row", "left_anti").select(*COLUMNS).unionByName(again)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that repeat no passage of the benchmark."""
    docs = docs.select(*COLUMNS)
    found = decontamination.contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), "text_hash").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return docs.join(hit, same, "left_anti")


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of each item of personal data in its place."""
    found = pii.find_private(docs.select(*COLUMNS))
    return (found.withColumn("text", pii.redact(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, for training, and whether they decode to its text."""
    text_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    encoded = byte_bpe.encode(docs.select("doc_id", "text", "lang", "source", text_sha256), token_counts.read_vocabulary("byte_bpe_50k.tiktoken"),
                              digests=True, keep_ids=True)
    return encoded.select("doc_id", "lang", "source", "ids", "decoded_sha256", (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
