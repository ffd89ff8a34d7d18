"""Corpus jobs: each takes ``(spark, root)`` and returns one row for each row of its table.

``root`` holds ``documents``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm import (byte_bpe, clustering, decontamination, phrases, pii, quality, sharding, similarity_join, substring_dedup, token_counts,
                       token_files, url_filter)
from attar.llm.url_filter import Rule
from attar.session import new_run_dir

#: Top-level domains and sections that the page filter decides without the classifier.
PAGE_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards by its id, with its place in the shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def count_document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every whole document, and whether they exceed a context of ``limit`` tokens."""
    vocabulary = token_counts.read_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    rows = _table(spark, root, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    counted = token_counts.add_token_counts(rows, vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")


def measure_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts of every whole document, and whether the rules keep it."""
    measured = quality.measure(_table(spark, root, "documents").select("doc_id", "text"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in every whole document."""
    found = pii.find_private(_table(spark, root, "documents").select("doc_id", "text"))
    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in pii.KINDS], F.sha2(pii.listed(exact), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every whole document, and of the bytes they decode to."""
    vocabulary = token_counts.read_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), vocabulary, digests=True)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every whole document without strings of 100 bytes that occur earlier in the corpus."""
    return substring_dedup.remove_repeats(_table(spark, root, "documents"))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return similarity_join.link_documents(_table(spark, root, "documents"))


def write_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of every whole document to searchable files, and list the documents as the files hold them."""
    vocabulary = token_counts.read_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    path = new_run_dir(spark, "token_files")
    token_files.write_tokens(_table(spark, root, "documents"), vocabulary, path, special={"<|endoftext|>": 50256})
    return token_files.read_documents(spark, path)


def cluster_embeddings(spark: SparkSession, root: str, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The cluster of every whole 64-part embedding, in units of 1/1024, and how tight the clusters are."""
    vectors = clustering.integer_vectors(_table(spark, root, "embeddings"), "embedding", width=64, scale=1024)
    first = clustering.first_vectors(vectors, "vec_id", "embedding", clusters, seed)
    found, centroids = clustering.cluster(vectors, "vec_id", "embedding", first, rounds)
    found = found.checkpoint()
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    totals = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row a cluster
              .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    totals = totals.crossJoin(totals.agg(F.sum("cluster_inertia").alias("inertia")))
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.collocations(_table(spark, root, "documents"))
