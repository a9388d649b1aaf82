"""Session helpers: run-time settings and the shared work folder.

Jobs write intermediate and output tables below the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). A folder of our
own is created only when the session has none, as in local tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Wall-clock trip times are ``TIMESTAMP_NTZ``; a session zone with daylight
    saving would shift some of them when truncated or formatted, so the jobs
    run in UTC. Adaptive execution re-plans joins and coalesces partitions at
    run time, and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # HotSpot does not compile methods over 8000 bytecodes; a fused stage
    # with wide standardising projections exceeds that and would then run
    # interpreted. Above the limit Spark runs the stage without fused code.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    # A trip takes some 20 bytes in Parquet and 300 in memory: tasks that sort
    # what they read would go by way of disk with larger splits.
    if not spark.sparkContext.getConf().contains("spark.sql.files.maxPartitionBytes"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, below the checkpoint root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark).rstrip('/')}/tidemark/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that do not need each other side by side, so that small jobs
    share the cluster. All of them end before the first error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def build_local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and command-line runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tidemark")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)
