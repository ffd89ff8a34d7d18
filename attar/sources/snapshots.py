"""Versioned table snapshots with a commit log of applied change batches.

Layout under a state folder::

    snapshots/<attempt>/     the table written by one attempt (Parquet)
    statuses/<attempt>/      that attempt's per-change statuses
    commits/                 append-only (version, batch_id, snapshot) rows

A commit is visible only once its rows are in ``commits``, which also name
the snapshot folder of each version. A run that dies, or is refused, after
writing its snapshot leaves an unreferenced attempt folder, and the next run
starts again from the last committed version under a new attempt name. So a
restart never loses or re-applies a batch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _statuses_of(snapshot: str) -> str:
    """Where the attempt that wrote ``snapshot`` keeps its statuses."""
    snapshots, attempt = os.path.split(snapshot)
    return os.path.join(os.path.dirname(snapshots), "statuses", attempt)


def apply_batches(spark: SparkSession, table: DataFrame, changes: DataFrame, state_dir: str,
                  apply: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
                  validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Apply the change batches not yet committed under ``state_dir``; return their statuses.

    ``table`` is the starting table, used only before the first commit.
    ``apply(base, pending) -> (new_table, statuses)`` does the work;
    ``validate(new_table)`` may raise to refuse the commit.
    """
    commits_path = os.path.join(state_dir, "commits")
    commits = _try_read(spark, commits_path)
    version = 0
    base, pending = table, changes
    if commits is not None:
        latest = commits.orderBy(F.desc("version")).select("version", "snapshot").first()
        version = latest["version"]
        base = spark.read.parquet(latest["snapshot"])
        pending = changes.join(commits.select("batch_id").distinct(), "batch_id", "left_anti")
    batch_ids = pending.select("batch_id").distinct()
    if batch_ids.isEmpty():  # no rows, with the columns that statuses have
        return apply(base, pending)[1].limit(0) if commits is None else spark.read.parquet(_statuses_of(latest["snapshot"])).limit(0)
    new_version = version + 1
    attempt = f"version={new_version}-{uuid.uuid4().hex[:12]}"
    new_table, statuses = apply(base, pending)
    snap = os.path.join(state_dir, "snapshots", attempt)
    new_table.write.parquet(snap)
    if validate is not None:
        validate(spark.read.parquet(snap))
    stat_path = _statuses_of(snap)
    statuses.write.parquet(stat_path)
    # One file, so that a commit is recorded whole or not at all.
    (batch_ids.select(F.lit(new_version).alias("version"), "batch_id", F.lit(snap).alias("snapshot"))
     .repartition(1).write.mode("append").parquet(commits_path))
    return spark.read.parquet(stat_path)


def all_statuses(spark: SparkSession, state_dir: str, otherwise: DataFrame) -> DataFrame:
    """The statuses of every committed change, over all runs; ``otherwise`` before the first commit."""
    commits = _try_read(spark, os.path.join(state_dir, "commits"))
    if commits is None:
        return otherwise
    # One row for each run that committed.
    return spark.read.parquet(*[_statuses_of(r["snapshot"]) for r in commits.select("snapshot").distinct().collect()])


def latest_snapshot(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The table as of the last committed version, or None before the first commit."""
    commits = _try_read(spark, os.path.join(state_dir, "commits"))
    if commits is None:
        return None
    return spark.read.parquet(commits.orderBy(F.desc("version")).first()["snapshot"])
