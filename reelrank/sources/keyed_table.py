"""Upserts on plain Parquet."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources.filesystem import (
    count_sequential_paths,
    glob_paths,
    size_in_bytes,
    touch,
)
from reelrank.sources.tables import constant_table

SNAPSHOT = "kind=snapshot"
CHANGES = "kind=changes"

# In a compacted folder's name, separates CHANGES from the first version that the folder covers.
SINCE_SEPARATOR = "-since-"


class _VersionFolder(NamedTuple):
    path: str
    first_version: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``. Supports one writer at a time.

    Each upsert adds a versioned folder containing only the changed rows. Above ``max_changes``
    live change folders, the latest are compacted, along with each preceding folder that is no
    larger than their combined size. The full table is therefore rewritten only when the changes
    reach its own size, and the cost of an upsert does not grow with the number of earlier ones.

    Folders are immutable and read only once committed, so a crash at any point leaves the table
    intact. Versions that are not in :meth:`live_paths` may be deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    max_changes: int = 16

    def exists(self) -> bool:
        """Return whether any write to the table has been committed."""
        return bool(self._live_folders())

    def live_paths(self) -> list[str]:
        """Return the path of the latest snapshot, followed by those of subsequent changes."""
        return [folder.path for folder in self._live_folders()]

    def read(self) -> DataFrame:
        """Return the current rows. Later upserts do not affect the result."""
        paths = self.live_paths()
        if not paths:
            return constant_table(self.spark, [], self.schema)
        snapshot = self.spark.read.schema(self.schema).parquet(paths[0])
        return (
            self._overlay(snapshot, self._newest(paths[1:])) if paths[1:] else snapshot
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows``, which must have unique keys. This is idempotent."""
        folders = self._live_folders()
        folders.append(self._write(rows, CHANGES if folders else SNAPSHOT))
        if len(folders) > self.max_changes + 1:
            self._merge_newest(folders)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, SNAPSHOT)

    def _merge_newest(self, folders: list[_VersionFolder]) -> None:
        sizes = [size_in_bytes(self.spark, folder.path) for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if start == 0:
            self._write(self.read(), SNAPSHOT)
        else:
            compacted = self._newest([folder.path for folder in folders[start:]])
            self._write(
                compacted, f"{CHANGES}{SINCE_SEPARATOR}{folders[start].first_version}"
            )

    def _live_folders(self) -> list[_VersionFolder]:
        """Find live folders by walking back from the latest version, without listing obsolete ones."""
        folders, version = [], self._versions() - 1
        while version >= 0:
            for marker in glob_paths(
                self.spark, f"{self._folder(version)}/kind=*/_SUCCESS"
            ):
                path = posixpath.dirname(marker)
                version = int(
                    posixpath.basename(path).partition(SINCE_SEPARATOR)[2] or version
                )
                folders.insert(0, _VersionFolder(path, version))
                if path.endswith(SNAPSHOT):
                    return folders
            version -= 1
        return []

    def _versions(self) -> int:
        """Return the number of writes started, including uncommitted ones."""
        return count_sequential_paths(self.spark, self._begun_mark)

    def _begun_mark(self, version: int) -> str:
        return f"{self.path}/_begun/{version}"

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version:010d}"

    def _newest(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if len(paths) == 1:
            return reader.parquet(*paths)
        changes = reader.option("basePath", self.path).parquet(*paths)
        latest_record = F.max_by(F.struct(*self.schema.names), "version").alias(
            "newest"
        )
        return changes.groupBy(*self.key).agg(latest_record).select("newest.*")

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = snapshot.join(changes, list(self.key), "left_anti")
        return unchanged.select(*self.schema.names).unionByName(changes)

    def _write(self, rows: DataFrame, kind: str) -> _VersionFolder:
        version = self._versions()
        touch(self.spark, self._begun_mark(version))
        folder = _VersionFolder(f"{self._folder(version)}/{kind}", version)
        writer = rows.select(*self.schema.names).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder.path
        )
        return folder
