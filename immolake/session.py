"""Session helpers: a local session for scripts and tests, and shared scratch paths."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "immolake") -> SparkSession:
    """A local session tuned like the cluster one: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Generated methods above the JIT's 8000-byte limit would run interpreted;
        # such stages fall back to split projections instead.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # Row counts of stored tables are answered from Parquet footers.
        .config("spark.sql.parquet.aggregatePushdown", "true")
        # On one machine, listing a few hundred batch folders is cheaper on the driver
        # than as a distributed job; clusters on object stores keep the default.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only
    when it is unset (local runs and tests) is a local folder created and
    registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        root = tempfile.mkdtemp(prefix="immolake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's executors.

    Stages that run Python in tasks (the page pass, the place-name form) call
    this first.  When the package is not installed as a zip or wheel, a zip
    of it is added with ``addPyFile``; Spark then serves it to every
    executor.  Done once per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package_dir):
        staging = tempfile.mkdtemp(prefix="immolake-pyfiles-")
        archive = shutil.make_archive(
            os.path.join(staging, "immolake"), "zip", root_dir=os.path.dirname(package_dir), base_dir="immolake"
        )
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
