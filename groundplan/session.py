"""SparkSession utilities: shared storage, reliable checkpointing and package distribution to executors."""

from __future__ import annotations

import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from groundplan import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Use small row groups and check their size from the first row, to bound reader memory even with multi-megabyte rows.
_MATERIALIZE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_JOB_THREAD_PREFIX = "groundplan-side-job"

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    default_settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("groundplan").config(
        map=default_settings | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _is_job_thread() -> bool:
    return threading.current_thread().name.startswith(_JOB_THREAD_PREFIX)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A session on a single machine may leave the setting out and gets a temporary folder; a cluster may not.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            f"{storage.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None and _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="groundplan-"))
        elif current_dir is None:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{storage.unique_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect SQL aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(expr(aggregate).alias(name) for name, aggregate in aggregates.items()),
    )
    return materialize(observed_df), observation.get


def materialize_counting(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows that match a SQL condition."""
    materialized_df, metrics = materialize_with_metrics(
        rows, n=f"count_if({condition})"
    )
    return materialized_df, metrics["n"]


def stash(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Persist ``rows`` as compressed Parquet and clean up shuffle files. Replaces :func:`materialize` for large rows."""
    spark = rows.sparkSession
    folder = f"{parent or get_shared_folder(spark)}/stash-{storage.unique_name()}"
    with tuned(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(**_MATERIALIZE_WRITE_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`stash` function bound to a unique scratch directory, which is deleted on exit."""
    sc = spark.sparkContext
    folder = new_work_folder(spark, "scratch")
    try:
        yield partial(stash, parent=folder)
    finally:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for rows that are small but expensive to process, such as file ranges."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still scale up, so use the shuffle partition count as a proxy for its target size.
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def tuned(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any that are already set on the session.

    Settings are session-wide, so this is a no-op in :func:`run_concurrently` worker threads.
    """
    with _setup_lock:
        applied_keys = [
            key
            for key in settings
            if spark.conf.get(key, None) is None and not _is_job_thread()
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless a limit is already configured.

    Text and geometries expand to many times their size in tasks. The setting is not reverted because DataFrames are
    evaluated lazily. Like :func:`tuned`, this is a no-op in :func:`run_concurrently` worker threads.
    """
    if not _is_job_thread() and spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs), _JOB_THREAD_PREFIX) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _iter_modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(),
            storage.unique_name(),
            f"groundplan-{storage.unique_name()}.zip",
        )
        zip_path.parent.mkdir(parents=True)
        with zipfile.ZipFile(zip_path, "w") as archive:
            for name, source in _iter_modules(files(__package__), __package__):
                archive.writestr(name, source)
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)
