"""Helpers for the cluster's shared file system and for staging intermediate results that survive executor loss."""

import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_log = logging.getLogger(__name__)
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return _resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the `column=value` partitions directly under `folder`, which need not exist."""
    return [
        name.partition("=")[2] for name in _glob_names(spark, f"{folder}/{column}=*")
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. Only local sessions may fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder or _get_local_folder(spark))
    return f"{(folder or context.getCheckpointDir()).rstrip('/')}/docketbell"


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, data_dir: str | None = None
) -> str:
    """Return a job's output folder: `out_dir` if given, otherwise a new shared folder.

    Reruns overwrite earlier results, so the folder must be new, empty or created by a docketbell job,
    and must not be the job's own input.
    """
    if out_dir is None:
        out_dir = _generate_folder_path(spark, "output")
        _log.info("No output folder was given; writing to %s", out_dir)
    elif data_dir is not None and qualify_path(spark, out_dir) == qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            f"The output folder must differ from the input folder {data_dir}."
        )
    marker = f"{out_dir}/_DOCKETBELL"
    if not exists(spark, marker):
        if _glob_names(spark, f"{out_dir}/*"):
            raise ValueError(
                f"{out_dir} holds other files; choose a new or empty output folder."
            )
        create_marker(spark, marker)
    return out_dir


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` to a shared Parquet folder and read them back, using the `spark` session if given.

    This truncates the lineage and gives later joins accurate size statistics, so Spark broadcasts only small results.
    The folder is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    spark = spark or rows.sparkSession
    folder = _generate_folder_path(spark, "scratch")
    try:
        rows.write.parquet(folder)
    finally:
        _register_cleanup(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def get_staged_bytes(staged_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `stage`."""
    folders = {unquote(file).rpartition("/")[0] for file in staged_df.inputFiles()}
    resolved_paths = (
        _resolve_path(staged_df.sparkSession, folder) for folder in folders
    )
    return sum(
        file_system.getContentSummary(hadoop_path).getLength()
        for file_system, hadoop_path in resolved_paths
    )


def stage_sorted(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a reliable checkpoint, preserving partitioning and row order.

    The checkpoint files are cleaned up in the same way as those written by `stage`.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _register_cleanup(
        rows.sparkSession,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpointed


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all folders staged within the block when it exits."""
    folders = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for file_system, hadoop_path in (
            _resolve_path(spark, folder) for folder in folders
        ):
            file_system.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that a small table does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _register_cleanup(spark: SparkSession, folder: str) -> None:
    """Register a newly created folder for deletion when the enclosing scope exits, or else on application exit."""
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    else:
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)


def _get_local_folder(spark: SparkSession) -> str:
    file_system, hadoop_path = _resolve_path(
        spark, Path(tempfile.mkdtemp(prefix="docketbell-")).as_uri()
    )
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def _generate_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def _glob_names(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
