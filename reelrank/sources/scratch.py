"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Data written here survives executor loss. Each application creates its own subdirectory under
``spark.checkpoint.dir`` and deletes only that subdirectory on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources import folders

_RUN_NAME = f"reelrank-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_conf_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="reelrank-checkpoints-")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_folder()


def _run_folder(spark: SparkSession) -> str:
    run_dir = f"{_shared_folder(spark)}/{_RUN_NAME}"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return run_dir


def _new_path(folder: str, prefix: str) -> str:
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, valid until the application or ``scratch_scope`` exits."""
    return _new_path(_current_scope.get() or _run_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Create a scratch directory that is deleted on exit, to limit storage use in long runs.

    Yields a function that materializes a DataFrame in the parent scope so it outlives the block.
    """
    parent_dir = _current_scope.get() or _run_folder(spark)
    scope_dir = _new_path(parent_dir, "scope")
    fs, hadoop_path = folders.resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _current_scope.set(scope_dir)
    try:
        yield lambda frame: _write_and_reload(frame, _new_path(parent_dir, "stage"))
    finally:
        _current_scope.reset(token)
        fs.delete(hadoop_path, True)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes instead of waiting for garbage collection."""
    # Threads may exit in any order; the last one to exit restores the original setting.
    with _cleanup_conf_lock:
        previous_values = _previous_cleanup_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_values.pop())


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a persisted copy of ``frame`` and unpersist it on exit."""
    # Identical plans share a cache entry. A unique no-op filter keeps other threads from
    # unpersisting this one.
    cached_df = frame.filter(F.lit(uuid.uuid4().hex).isNotNull()).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back.

    This truncates the lineage and, unlike ``checkpoint``, gives the optimizer accurate size
    statistics for choosing broadcast joins.
    """
    return _write_and_reload(frame, scratch_path(frame.sparkSession, "stage"))


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the scratch tables returned by ``materialize``; other DataFrames are ignored."""
    for frame in frames:
        if path := _materialized_paths.pop(frame, None):
            fs, hadoop_path = folders.resolve_hadoop_path(frame.sparkSession, path)
            fs.delete(hadoop_path, True)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a job's tables and models: ``output_dir`` or a new scratch path."""
    return str(output_dir) if output_dir else scratch_path(spark, "output")
