"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.attar.outputDir"


def build_session(master: str | None = None, app_name: str = "attar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    converts joins to broadcast when a side turns out small at run time
    (the size check behind every dimension join), and splits skewed join
    partitions such as the walk-in customer's or the best seller's rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is only read here.
    A local-mode session without the setting (tests, a laptop) gets a fresh
    folder of its own; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    current = tempfile.mkdtemp(prefix="attar-checkpoints-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write snapshots, models and side outputs.

    ``spark.attar.outputDir`` wins when set; otherwise a subfolder of the
    checkpoint folder is used.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "attar-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, never-used folder for one run of ``job``."""
    return os.path.join(output_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def state_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps its progress over the tables under ``root``.

    With ``spark.attar.outputDir`` set, every run over the same tables gets the
    same folder, so a job goes on where the last run stopped. Without it, each
    run gets a new folder and starts afresh.
    """
    if not spark.conf.get(OUTPUT_DIR_CONF, None):
        return new_run_dir(spark, job)
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), "state", f"{job}-{name}")
