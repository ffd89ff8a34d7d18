"""URL filter: host rules, and a classifier for the URLs that no rule names.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://`` or a URL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://`` or a URL."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    rule = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in longest], F.lit(None).cast("struct<rule: string, verdict: string>"))
    return pages.withColumn("matched", rule).select("*", "matched.rule", "matched.verdict").drop("matched")


def _characters(df: DataFrame) -> DataFrame:
    """Host and path, with marks at the ends and between them, as single characters."""
    return df.withColumn("characters", F.split(F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$")), ""))


def train(labelled: DataFrame, n: int = 4, features: int = 1 << 14) -> Pipeline | None:
    """Fit the classifier on ``host``, ``path`` and ``verdict``; None without any labelled URL."""
    examples = _characters(labelled).withColumn("label", (F.col("verdict") == "block").cast("double")).cache()
    try:
        if examples.isEmpty():
            return None
        return Pipeline(stages=[
            NGram(n=n, inputCol="characters", outputCol="grams"),
            HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=25),
        ]).fit(examples)
    finally:
        examples.unpersist()


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, sample: int = 5_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    A URL takes the verdict of the longest rule that fits it, and else that of
    the classifier. Without a table of ``labelled`` URLs (url, verdict), the
    classifier learns from at most ``sample`` of the distinct URLs that a rule
    decides, drawn by hash. Null and malformed URLs have an empty host and path.
    With nothing to learn from, everything that no rule blocks is allowed.
    Columns named like the new ones are replaced; all others stay, whatever their names.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    given = [F.col("url") if c == "url" else F.col(f"page.`{c}`").alias(c) for c in pages.columns] + ["host", "path", "rule", "verdict"]
    # The pages' own columns move aside, so that none clashes with those of the classifier.
    pages = match_rules(pages.select("url", F.struct(F.lit(0).alias("url"), *[F.col(f"`{c}`") for c in pages.columns if c != "url"]).alias("page")), rules)
    if labelled is None:
        known = pages.where("rule is not null").select("host", "path", "verdict").distinct()
        labelled = known.orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample)
    else:
        labelled = labelled.select("verdict", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    model = train(labelled)
    if model is None:
        return pages.withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).select(*given)
    scored = model.transform(_characters(pages))
    blocked = vector_to_array("probability")[1] > 0.5
    return (scored.withColumn("verdict", F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")))
            .select(*given))
