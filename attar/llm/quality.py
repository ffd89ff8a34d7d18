"""Quality rules on whole texts, applied as a short-circuit cascade.

Each rule is one column expression that Spark evaluates only where no earlier
rule has rejected the text. A sample shows what each rule costs and how much it
rejects; the rules then run in the order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where words are separated: space and tab to carriage return.
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def count_symbols(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def count_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def count_repeated_words(words: Column) -> Column:
    """Words in runs of three that occur more than once in the text, the first occurrence included."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    counted = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(_covered(r)))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def _covered(runs: Column) -> Column:
    """Words in the runs whose hash occurs twice: sort by hash, keep equal neighbours, join their places."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(placed, lambda p: F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"])
                                           | F.get(p, k + 1)["h"].eqNullSafe(x["h"])))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    gains = let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))))
    return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)


def _capitals(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"\P{Lu}+", ""))


def _letters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"\P{L}+", ""))


#: What every text must pass: at least 50 words, at most half of them in repeated runs.
BASE_RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda text: F.size(words_of(text)) < 50,
    "repetitive": lambda text: let(words_of(text), lambda w: 100 * count_repeated_words(w) > 50 * F.size(w)),
}
#: Junk that has enough different words: strings of symbols, and texts that shout.
#: Texts labelled good have no symbols in 99.9 % of cases, and under 10 % capitals.
JUNK_RULES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda text: 4 * count_symbols(text) > F.size(words_of(text)),
    "capitals": lambda text: 2 * _capitals(text) > _letters(text),
}


def order_rules(documents: DataFrame, rules: dict[str, Callable[[Column], Column]], sample: int = 2_000) -> list[str]:
    """Names of the rules, most rejections per second first, as measured on about ``sample`` rows.

    The order affects speed alone: a text is rejected if any rule rejects it.
    """
    n = documents.count()
    rows = documents.select("text").sample(min(1.0, sample / max(n, 1)), seed=1).cache()
    rows.count()
    gains = {}
    for name, rejects in rules.items():
        started = time.perf_counter()
        rejected = rows.agg(F.count_if(rejects(F.col("text")))).first()[0]
        gains[name] = rejected / (time.perf_counter() - started)
    rows.unpersist()
    return sorted(rules, key=lambda name: (-gains[name], name))


def rejected_by(documents: DataFrame, rules: dict[str, Callable[[Column], Column]]) -> Column:
    """The first rule of the cascade that rejects ``text``, or null if all accept it.

    Null and empty texts have no words, so they fail a minimum of words and no
    other rule. An empty table gives an order all the same.
    """
    order = order_rules(documents, rules)
    return F.coalesce(*[F.when(rules[name](F.coalesce("text", F.lit(""))), F.lit(name)) for name in order], F.lit(None).cast("string"))


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts behind the rules (long) and the verdicts ``base_failed`` and ``kept``.

    Columns named like the new ones are replaced; all others pass through. The
    cascade of junk rules runs only on texts that pass the base rules.
    """
    counts = let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count_repeated_words(w).cast("long").alias("n_repeat_words")))
    documents = documents.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    measured = documents.select("*", counts.alias("_counts"), count_symbols(F.col("text")).cast("long").alias("n_symbols"),
                                count_duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines")).select("*", "_counts.*").drop("_counts")
    measured = measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    junk = rejected_by(documents, JUNK_RULES)
    return measured.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(junk.isNull()))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that every rule accepts, with their columns unchanged."""
    verdict = rejected_by(documents, BASE_RULES | JUNK_RULES)
    return documents.where(verdict.isNull())
