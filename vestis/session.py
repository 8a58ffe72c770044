"""Session helpers: building a session and locating shared working storage.

Jobs that cut lineage (reliable checkpoints), keep fitted models or write
stage tables need a folder every executor can reach.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; vestis reads it from the session and
never invents a machine-local one there.  Only a local-mode session with no
setting gets a fresh private folder, which is what tests and laptops need.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vestis", extra: dict | None = None) -> SparkSession:
    """A session with the settings vestis assumes: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the same SQL settings in which column names differ by case."""
    session = spark.newSession()
    for row in spark.sql("SET").collect():
        if session.conf.isModifiable(row["key"]):
            session.conf.set(row["key"], row["value"])
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def task_slots(spark: SparkSession) -> int:
    """How many tasks can run at the same time."""
    context = spark.sparkContext._jsc.sc()
    return max(1, context.maxNumConcurrentTasks(context.resourceProfileManager().defaultResourceProfile()))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder, from ``spark.checkpoint.dir``.

    When the setting is absent and the master is local, a new private folder
    is created and registered as the checkpoint folder.  On any other master a
    missing setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="vestis-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared working folder for one run's outputs."""
    base = shared_dir(spark)
    path = _join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    if _is_local_path(path):
        os.makedirs(_local(path), exist_ok=True)
    return path


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for the model and stage store, which later applications find too.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the one
    that Spark makes there for each application."""
    own = shared_dir(spark)
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return _join(configured or own, "store", *parts)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run within it delete their shuffle files when they end.

    Otherwise these stay on disk until the JVM collects garbage, next to the
    written result that all later steps read."""
    before = spark.conf.get(FREE_SHUFFLES_CONF, None)
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES_CONF)
        else:
            spark.conf.set(FREE_SHUFFLES_CONF, before)


@contextmanager
def garbage_collected(spark: SparkSession, seconds: float = 10) -> Iterator[None]:
    """Within it, the Spark driver's JVM collects garbage every few ``seconds``.

    Spark deletes the shuffle files of RDDs that nothing refers to any more only
    then, and a JVM with memory to spare may not do so for half an hour."""
    done = threading.Event()

    def collect() -> None:
        while not done.wait(seconds):
            spark._jvm.java.lang.System.gc()

    thread = threading.Thread(target=collect, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


def written(rows: DataFrame, label: str) -> tuple[str, DataFrame]:
    """Compute ``rows`` once into a new folder of the shared working storage."""
    folder = new_run_dir(rows.sparkSession, label)
    with shuffles_freed(rows.sparkSession):
        rows.write.mode("append").parquet(folder)
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def _is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
