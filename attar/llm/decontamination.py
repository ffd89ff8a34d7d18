"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the smallest hash of k consecutive words in every window of
``span`` words. A shared run of ``span`` words therefore shares a fingerprint.
Documents and benchmark join on fingerprints, and each hit is extended word by
word, so that only runs of at least ``span`` equal words count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.llm import filters
from attar.llm.hashing import ALPHANUMERIC, gram_hashes, texts, word_hashes
from attar.session import checkpoint_root

SPAN = 10
GRAM = 5

_HITS = "array<struct<print: long, size: int, at: int, context: array<long>>>"


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash (the first, on ties) in each window of ``width`` hashes."""
    if len(grams) < width:
        return np.zeros(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _context(words: np.ndarray, at: int, span: int, gram: int) -> np.ndarray:
    """The words around a fingerprint that a shared run of ``span`` words can reach; 0 beyond the text."""
    reach = span - gram
    around = np.zeros(gram + 2 * reach, dtype=np.uint64)
    first, last = max(0, at - reach), min(len(words), at + gram + reach)
    around[first - at + reach:last - at + reach] = words[first:last]
    return around.view(np.int64)


def _fingerprints(words: np.ndarray, span: int, gram: int, sizes: list[int], keep=None) -> list[dict]:
    """Winnowed fingerprints, then all runs of the given shorter ``sizes``; ``keep`` tests their hashes."""
    grams = gram_hashes(words, gram)
    found = winnow(grams, span - gram + 1)
    if keep is not None:
        found = found[keep(grams[found])]
    prints = grams.view(np.int64)
    out = [{"print": int(prints[i]), "size": span, "at": int(i), "context": _context(words, i, span, gram)} for i in found]
    for size in sizes:
        runs = gram_hashes(words, size) ^ np.uint64(size)
        own = np.arange(len(runs)) if keep is None else np.flatnonzero(keep(runs))
        out += [{"print": int(runs.view(np.int64)[i]), "size": size, "at": int(i), "context": None} for i in own]
    return out


def _scan(batches: Iterator[pa.RecordBatch], span: int, gram: int, sizes: list[int] | None, held) -> Iterator[pa.RecordBatch]:
    """Add the number of words and the fingerprints; without ``sizes``, a short text is one run of its own size."""
    kind = pa.list_(pa.struct([("print", pa.int64()), ("size", pa.int32()), ("at", pa.int32()), ("context", pa.list_(pa.int64()))]))
    keep = None if held is None else lambda hashes: filters.may_hold(held.value, hashes)
    for batch in batches:
        n_words, prints = [], []
        for text in texts(batch):
            words = word_hashes(text, ALPHANUMERIC)
            own = sizes if sizes is not None else [len(words)] if 0 < len(words) < span else []
            n_words.append(len(words))
            prints.append(_fingerprints(words, span, gram, own, keep))
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(n_words, pa.int64()), pa.array(prints, kind)],
                                         names=[*rest, "n_words", "prints"])


def contamination(documents: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Per document row: doc_id, text_hash, n_words, n_hit and the sorted ``items`` (ids as strings) it repeats.

    Words are runs of letters and digits, compared in lower case. A word is hit
    when it stands in a run of ``span`` words that a benchmark item also has; an
    item with fewer words counts where all of it occurs. Null texts have no
    words. Rows with the same id and text get the same result each. An item
    without an id is listed as an empty string. Either table may be empty.

    Only fingerprints that pass a filter of fixed size are shuffled, so clean
    documents cost one scan. A passage that many documents share is a skewed
    join key, which adaptive execution splits.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    items = items.mapInArrow(lambda b: _scan(b, span, gram, None, None), f"item_id string, n_words long, prints {_HITS}")
    items = items.select("item_id", F.inline("prints")).distinct().checkpoint()
    sizes = [r[0] for r in items.select("size").distinct().collect() if r[0] < span]
    held = spark.sparkContext.broadcast(filters.bit_filter(items, "print"))

    scanned = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
               .mapInArrow(lambda b: _scan(b, span, gram, sizes, held), f"doc_id long, text_hash long, n_words long, prints {_HITS}")
               .checkpoint())
    hits = scanned.where(F.size("prints") > 0).dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", F.inline("prints"))
    item = items.select("print", "size", "item_id", F.col("context").alias("theirs"))
    reach = span - gram
    same = F.expr("transform(context, (w, i) -> w = theirs[i] and w != 0)")
    left = F.expr(f"coalesce(array_position(reverse(slice(same, 1, {reach})), false), 0)")
    right = F.expr(f"coalesce(array_position(slice(same, {reach + gram + 1}, {reach}), false), 0)")
    runs = (hits.join(item, ["print", "size"]).withColumn("same", same)
            .withColumn("before", F.when(left == 0, reach).otherwise(left - 1))
            .withColumn("after", F.when(right == 0, reach).otherwise(right - 1))
            .where((F.col("size") < span) | (F.col("before") + F.col("after") + gram >= span))
            .select("doc_id", "text_hash", "item_id",
                    F.when(F.col("size") < span, F.col("at")).otherwise(F.col("at") - F.col("before")).cast("int").alias("first"),
                    F.when(F.col("size") < span, F.col("at") + F.col("size"))
                    .otherwise(F.col("at") + gram + F.col("after")).cast("int").alias("end")))
    per_doc = (runs.groupBy("doc_id", "text_hash")
               .agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("runs"),
                    F.sort_array(F.collect_set("item_id")).alias("items")))
    covered = F.expr("""aggregate(runs, struct(0L as n, 0 as upto),
        (a, r) -> struct(a.n + greatest(r.end - greatest(r.first, a.upto), 0) as n, greatest(a.upto, r.end) as upto)).n""")
    per_doc = per_doc.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), covered.alias("n_hit"), "items")
    return (scanned.join(per_doc, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("text_hash").eqNullSafe(F.col("t")), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
