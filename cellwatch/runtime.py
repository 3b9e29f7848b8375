"""Spark session setup and the shared directory where jobs stage intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwatch.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # HotSpot does not JIT-compile methods larger than this many bytes.
    _METHOD_LIMIT_SETTING: "8000",
    # One job generates more classes than the default cache holds, and evictions force recompiles.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each task holds several off-heap copies of an Arrow batch, and strings can fill any batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALL_SCAN_SPLIT_LIMIT = 8

_staged_folders: ContextVar[list[Folder]] = ContextVar("staged")

# Maps (session id, config key) to the original value followed by the active overrides.
_conf_overrides: dict[tuple[int, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with this library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("cellwatch")
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave the setting unset. It gets a temporary folder that
    lasts until the process exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if checkpoint_dir is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cellwatch-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, deleted by any enclosing ``scratch`` block."""
    path = new_shared_path(spark, "stage")
    if (folders := _staged_folders.get(None)) is not None:
        folders.append(Folder(spark, path))
    return path


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value. Overrides may overlap across threads."""
    with _conf_overrides_lock:
        values = _conf_overrides.setdefault(
            (id(spark), name), [spark.conf.get(name, None)]
        )
        values.append(str(value))
        spark.conf.set(name, values[-1])
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del values[len(values) - 1 - values[::-1].index(str(value))]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _conf_overrides[id(spark), name]


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark split generated methods that are too large to JIT-compile.

    Wide projections fused into one method run several times slower otherwise. A limit already
    configured on the session takes precedence.
    """
    limit = spark.conf.get(
        _METHOD_LIMIT_SETTING, _SESSION_DEFAULTS[_METHOD_LIMIT_SETTING]
    )
    return session_setting(spark, _METHOD_LIMIT_SETTING, limit)


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    The result survives executor loss. Unlike a cache or a checkpoint, it also supports column
    pruning and gives the optimizer accurate size statistics. Upstream shuffle files are cleaned up
    immediately. Filters on ``partition_by`` benefit from partition pruning.
    """
    return write_and_read(df, new_scratch_path(df.sparkSession), partition_by)


def write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Like ``stage``, but write to a new directory that the caller is responsible for."""
    with limit_codegen_method_size(df.sparkSession), session_setting(
        df.sparkSession, _SHUFFLE_CLEANUP_SETTING, True
    ):
        df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``stage``, but preserve partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, delete the directories that ``stage`` created inside the block."""
    token = _staged_folders.set([])
    try:
        yield
    finally:
        for folder in _staged_folders.get():
            folder.delete()
        _staged_folders.reset(token)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to make use of idle cores.

    Returns their results in order. If one step fails, the others still run to completion.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_small_scan(df: DataFrame, key: Column) -> DataFrame:
    """Repartition a scan with very few splits to parallelize work that multiplies its size.

    Larger scans are returned unchanged, so even a skewed ``key`` puts at most a few splits' worth
    of rows in one partition.
    """
    n_tasks = min(
        _SMALL_SCAN_SPLIT_LIMIT, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_tasks, key) if 2 * df.rdd.getNumPartitions() <= n_tasks else df
    )
