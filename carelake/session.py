"""Session and storage helpers.

Jobs never invent machine-local folders.  Anything they must persist outside
the catalog (stream checkpoints, load ledgers, staging output) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session may leave it unset; it then uses its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "carelake", cores: int | str = "*", conf: dict | None = None) -> SparkSession:
    """A local session for development and tests (UI off, loopback only)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.host", "127.0.0.1")
    )
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``, or the warehouse of a local session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_carelake_state"
    return _strip_slash(root)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared work root (never a local temp)."""
    root = work_root(spark) + "/rdd_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root
