"""Session settings the library relies on, and where it keeps durable scratch output."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times are UTC instants; formatting them as text, reading local ISO text from messages and
    cutting epoch-aligned windows all assume the session zone is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; without one, jobs there fail rather than write to
    disks that executors don't share. In a local session the folder falls back to
    ``<spark.sql.warehouse.dir>/_milpa`` and is registered as the checkpoint directory, so that
    ``DataFrame.checkpoint()`` and the streaming jobs agree on one place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_milpa"
        if context is not None:
            context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (for instance under Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """Default number of tasks the cluster runs at once."""
    context = _context(spark)
    if context is not None:
        return int(context.defaultParallelism)
    return int(spark.conf.get("spark.default.parallelism", "8"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
