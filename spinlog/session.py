"""Session settings, shared scratch space and concurrent Spark jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spinlog.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Merges and iterative jobs run the same plans many times. The next three settings reduce the cost of rebuilding them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scratch_roots: dict[tuple[str, str], Folder] = {}
_scratch_lock = threading.Lock()
_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive skew handling enabled. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("spinlog").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique scratch path that is accessible to all executors.

    The path is in a per-application directory under ``spark.checkpoint.dir``, which is deleted when the application
    ends. Only a local session may leave that setting unset. Inside a ``scratch_scope``, the path is deleted when the
    scope exits, unless ``lasting`` is set.
    """
    folder = _get_scratch_root(spark) if lasting else _get_scratch_folder(spark)
    return folder.path_of(f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory for the block, so that data materialized inside it is deleted on exit."""
    with _get_scratch_folder(spark).passing_child("scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    Downstream steps reuse the computed result, tolerate executor loss, benefit from column pruning and are planned
    with accurate size statistics.
    """
    return _read_materialized(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _read_materialized(job(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitions. Spark can clean it up once unreferenced."""
    spark_context = df.sparkSession.sparkContext
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(_get_scratch_root(df.sparkSession).path)
    return df.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    materialized = run_in_parallel(
        dfs[0].sparkSession, lambda index: materialize(dfs[index]), range(len(dfs))
    )
    return list(materialized.values())


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for a small number of independent items, so that their stages share the cluster."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> Folder:
    return _scratch_scope.get() or _get_scratch_root(spark)


def _get_scratch_root(spark: SparkSession) -> Folder:
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = f"file:{tempfile.gettempdir()}"
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = Folder(spark, shared_dir).temporary_child(
                "spinlog"
            )
    return _scratch_roots[cache_key]
