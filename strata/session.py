"""Session helpers: build a session and find the shared folders it names."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    This is the folder the cluster names in spark.checkpoint.dir. When the
    session leaves it unset, state goes under the session's warehouse folder,
    which is shared storage as well; never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The folder under which published tables are stored (spark.sql.warehouse.dir)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for one run's own output folders."""
    return uuid.uuid4().hex[:12]


def source_id(base_dir: str) -> str:
    """A short name for a source folder, under which a job keeps its state from run to run."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]


def join_path(*parts: str) -> str:
    return os.path.join(*parts) if "://" not in parts[0] else "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))
