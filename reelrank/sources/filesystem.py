"""Path operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import bisect
import contextlib
import itertools
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark's readers ignore names that start with an underscore.
STAGED_FOLDER = "_staged"
REPLACED_FOLDER = "_replaced"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_sequential_paths(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Count the existing paths numbered 0, 1, 2, ..., assuming they are created in that order.

    Exponential search takes two lookups per doubling of the count; a listing would read every name.
    """
    upper_bound = 1
    while exists(spark, path_of(upper_bound - 1)):
        upper_bound *= 2
    return bisect.bisect_left(
        range(upper_bound - 1),
        True,
        upper_bound // 2,
        key=lambda index: not exists(spark, path_of(index)),
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(f"cannot move {path} to {new_path}, which exists already")
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"could not move {path} to {new_path}")


def make_timestamped_name(prefix: str) -> str:
    """Return a unique name that sorts by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextlib.contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a write location whose contents are available at ``path`` once the block completes.

    Existing output stays live until the new output is complete, then is backed up to a sibling
    ``_replaced`` folder. No data is lost if a rerun fails or the wrong path was given.
    """
    if not exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path, backup_path = (
        posixpath.join(parent, subfolder, make_timestamped_name(name))
        for subfolder in (STAGED_FOLDER, REPLACED_FOLDER)
    )
    yield staging_path
    move(spark, path, backup_path)
    move(spark, staging_path, path)
    log.info("the earlier output %s is kept as %s", path, backup_path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if one of the paths equals or contains another.

    Jobs that overwrite a folder check this first to avoid accidentally replacing their own input.
    """
    qualified_paths = []
    for path in paths:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        qualified_paths.append(
            file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        )
    for outer, inner in itertools.pairwise(sorted(qualified_paths)):
        if inner.startswith(outer):
            raise ValueError(f"the paths {outer} and {inner} overlap")
