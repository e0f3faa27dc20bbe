"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate
size statistics and column pruning.
"""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULT_OPTIONS = {"compression": "zstd"}


def _new_folder_name() -> str:
    return f"reelrank-{uuid.uuid4().hex}"


# The active scratch folder: that of this thread's innermost scope, or the process-wide default.
_scratch_folder_name = ContextVar("scratch_folder", default=_new_folder_name())
_created_folders: set[str] = set()

# Paths of the scratch tables written by this process, keyed by unique table name.
_materialized_tables: dict[str, str] = {}


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reelrank-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or the context's checkpoint folder.

    Where there is neither, a local session gets a temporary folder and a cluster an error.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{_local_temp_folder().name}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure iterative MLlib algorithms have a shared checkpoint folder for truncating lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder, under the shared checkpoint folder."""
    folder = _ensure_scratch_folder(
        spark, f"{get_checkpoint_folder(spark)}/{_scratch_folder_name.get()}"
    )
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


def _ensure_scratch_folder(spark: SparkSession, path: str) -> str:
    """Create a scratch folder on first use and register it for deletion when Spark exits."""
    if path not in _created_folders:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _created_folders.add(path)
    return path


def materialize(
    rows: DataFrame,
    label: str,
    options: Mapping | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    writer = rows.write.options(**{**_DEFAULT_OPTIONS, **(options or {})})
    writer.parquet(path, partitionBy=partition_by)
    _materialized_tables[path.rpartition("/")[2]] = path
    return spark.read.schema(rows.schema).parquet(path)


def drop_materialized(df: DataFrame) -> None:
    """Delete the tables that :func:`materialize` wrote for ``df``, leaving other inputs intact."""
    path_segments = {name for file in df.inputFiles() for name in file.split("/")}
    for name in filter(_materialized_tables.__contains__, path_segments):
        file_system, hadoop_path = resolve_hadoop_path(
            df.sparkSession, _materialized_tables.pop(name)
        )
        file_system.delete(hadoop_path, True)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder for the enclosed block and delete it on exit.

    Results may read from scratch tables, so they must be saved or collected inside the scope.
    """
    enable_checkpoints(spark)
    name = _new_folder_name()
    path = _ensure_scratch_folder(spark, f"{get_checkpoint_folder(spark)}/{name}")
    token = _scratch_folder_name.set(name)
    try:
        yield
    finally:
        _scratch_folder_name.reset(token)
        _created_folders.remove(path)
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
