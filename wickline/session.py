"""Spark session setup, shared scratch storage, and helpers for jobs with multiple outputs."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache
from threading import RLock
from uuid import uuid4

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.folders import escape_glob_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A page body can be 300 KB, so the default batch size of 4096 rows could use over 1 GB per backfill task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Capturing Python call sites and recompiling generated code would otherwise dominate a small hourly run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CACHE_SETTINGS = {
    # Otherwise a small cached result keeps all its shuffle partitions and writes one tiny file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_SETTINGS_LOCK = RLock()
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_SIZE = "16m"
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(app_name: str) -> SparkSession:
    """Get or create the session for the CLI. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def limit_file_split_size(spark: SparkSession) -> None:
    """Cap input splits at 16 MB for the rest of the session, unless the user has configured a size.

    A sparse row expands to over ten times its stored size in a sort, so Spark's 128 MB default needs gigabytes per
    task. The setting is read at execution time, so it cannot be scoped to the call that builds the plan.
    """
    with _SETTINGS_LOCK:
        if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is None:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, _MAX_SPLIT_SIZE)


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read_fn`` with input splits capped at 16 MB, even if the user has configured a larger size.

    Files are split using the config of the session that opened them. Reading through a clone of ``spark`` therefore
    preserves the user's split size for all other reads, even within the same plan.
    """
    limit_file_split_size(spark)
    if _parse_size_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY)) <= _parse_size_bytes(
        _MAX_SPLIT_SIZE
    ):
        return read_fn(spark)
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which both sessions already share.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    cloned_session.conf.set(_MAX_PARTITION_BYTES_KEY, _MAX_SPLIT_SIZE)
    rows = read_fn(cloned_session)
    # A union inherits the session of its left input, so the rest of the plan runs in the caller's session.
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the folder that ``spark.checkpoint.dir`` names, which every executor can reach."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage. Unlike a checkpoint, this gives accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not configured, so a cache or stream can capture them."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across outputs and unpersist on exit. Lost blocks are recomputed from lineage."""
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _parse_size_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")
    return _get_temp_dir().name


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode, which is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="wickline-", ignore_cleanup_errors=True)
