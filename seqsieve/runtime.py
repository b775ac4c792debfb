"""Spark session setup, shared scratch storage, and checkpointing that survives executor loss."""

from __future__ import annotations

import atexit
import io
import json
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from importlib import resources
from typing import Any

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from seqsieve.sources.files import resolve_hadoop_path, write_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PROCESS_SCRATCH = ExitStack()
atexit.register(_PROCESS_SCRATCH.close)
_scratch: ContextVar[ExitStack] = ContextVar("scratch", default=_PROCESS_SCRATCH)

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. Any classic (non-Connect) session also works."""
    builder = SparkSession.builder.appName("seqsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    The path comes from ``spark.checkpoint.dir``. That setting is optional only in local mode,
    which falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="seqsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared directory.

    The path is deleted when the enclosing :func:`scratch_scope` exits, or on process exit if
    there is no enclosing scope.
    """
    location = _unique_path(spark, prefix)
    _scratch.get().callback(_delete_path, *resolve_hadoop_path(spark, location))
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch paths on exit. Results must be written inside the block."""
    with ExitStack() as cleanup_stack:
        reset_token = _scratch.set(cleanup_stack)
        try:
            yield
        finally:
            _scratch.reset(reset_token)


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{ensure_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _delete_path(file_system: Any, path: Any) -> None:
    # Best-effort cleanup: a dead JVM or unreachable storage must not fail a completed job.
    with suppress(Py4JError, ConnectionError):
        file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating its lineage."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` on ``rows`` and compute ``aggregates`` in the same pass.

    Null aggregates, such as a sum over no rows, are returned as 0.
    """
    observed = rows.observe(
        "stored", *(expr.alias(name) for name, expr in aggregates.items())
    )
    checkpointed = checkpoint(observed)
    # Read from the executed plan: Observation blocks on a listener event a busy cluster may drop.
    metrics = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("stored").json()
    )
    return checkpointed, {
        name: 0 if value is None else value for name, value in metrics.items()
    }


def checkpoint_columnar(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so wide tables benefit from column pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so tasks can import it on executors where it is not installed."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        spark.sparkContext.addPyFile(
            _write_persistent_file(spark, "package", ".zip", buffer.getvalue())
        )
        _contexts_with_package.add(spark.sparkContext)


def ship_file(spark: SparkSession, prefix: str, content: bytes) -> str:
    """Distribute ``content`` to every executor and return its file name for ``SparkFiles.get``."""
    location = _write_persistent_file(spark, prefix, ".bin", content)
    spark.sparkContext.addFile(location)
    return location.rpartition("/")[2]


def _write_persistent_file(
    spark: SparkSession, prefix: str, suffix: str, content: bytes
) -> str:
    """Write a shared file kept until process exit, as new executors may fetch it at any time."""
    location = _unique_path(spark, prefix) + suffix
    _PROCESS_SCRATCH.callback(_delete_path, *resolve_hadoop_path(spark, location))
    return write_bytes(spark, location, content)


def _iter_source_files(directory: Any, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
