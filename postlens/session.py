"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that must write (exports, upsert tables, stream progress, fitted models)
write under the folder the cluster names in ``spark.checkpoint.dir``. Only when
that setting is absent and Spark runs in local mode do we pick a folder of our
own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_LOCAL_WORK_DIR: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "postlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for the post workloads.

    UTC session time zone, adaptive execution with skew-join splitting and
    partition coalescing, Arrow for pandas exchange, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). If
    neither is set, local mode gets a private folder; a cluster must set it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIR:
        _LOCAL_WORK_DIR[key] = tempfile.mkdtemp(prefix="postlens-work-")
        sc.setCheckpointDir(_LOCAL_WORK_DIR[key])
    return _LOCAL_WORK_DIR[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder, and return it."""
    base = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the work folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/postlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job``'s output over ``source``, so reruns replace it."""
    import hashlib
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/postlens/{job}/{key}"
