"""Spark runtime utilities: shared storage, materialized intermediates and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohort_audit import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# Intermediates need no _SUCCESS markers, nor checksum files on a mounted file system, where Hadoop may fork
# several processes per file just to set its permissions.
LIGHTWEIGHT_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Directories to clean up when the innermost ``scratch`` block exits.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder, for its own lifetime; on a cluster that is an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="cohort-audit-")
        files.delete_on_exit(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, under a per-application parent directory."""
    return f"{get_shared_folder(spark)}/cohort-audit-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediates written by :func:`materialize` and :func:`checkpoint` inside the block."""
    cleanup_paths: list[str] = []
    token = _scratch_folders.set(cleanup_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in cleanup_paths:
            files.remove(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    Unlike a cache, the files survive executor loss. They also give Spark accurate size statistics for
    choosing between a broadcast and a shuffle join. They are deleted when the enclosing :func:`scratch`
    block exits, or on application exit if there is no such block.
    """
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete any intermediates it created."""
    path = new_scratch_path(spark, "step")
    if (cleanup_paths := _scratch_folders.get()) is not None:
        cleanup_paths.append(path)
    with scratch(spark):
        df = build_df()
        df.write.options(**LIGHTWEIGHT_WRITE_OPTIONS).parquet(
            path, mode="errorifexists"
        )
    if cleanup_paths is None:
        files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_lazily(rows: DataFrame) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that calls :func:`materialize` on ``rows`` on first use and memoizes the result.

    Cleanup is tied to the :func:`scratch` block enclosing this call, regardless of where the getter is first called.
    """
    context, lock = copy_context(), threading.Lock()
    materialize_once = cache(lambda: context.run(materialize, rows))

    def get_materialized_df() -> DataFrame:
        with lock:
            return materialize_once()

    return get_materialized_df


def releases_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its intermediates. Its first argument must be the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_result(spark, lambda: job(spark, *args, **kwargs))

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of :func:`materialize` when partitioning and order must be preserved."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (cleanup_paths := _scratch_folders.get()) is not None:
        cleanup_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def pickle_module_by_value(module_name: str) -> None:
    """Register a module or package to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so Spark knows its size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so their Spark jobs overlap. Results are in input order.

    Training is a long sequence of short jobs, so training one model at a time leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
