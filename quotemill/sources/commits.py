"""Atomic Parquet writes."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import get_file_system, hadoop_path, read_json, write_json

# Writes a DataFrame to a path that doesn't exist yet.
Writer = Callable[[DataFrame, str], None]

# Prices and metrics are doubles, which the default codec compresses poorly.
COMPRESSION = "zstd"

_METADATA_FILE = "_notes.json"


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, compression=COMPRESSION)


class CommitFolder:
    """A directory of named Parquet subdirectories, each committed atomically.

    Data is staged in an underscore-prefixed directory, which Spark's readers skip, and published
    with a single rename. This requires a file system with atomic directory renames, such as HDFS
    or a POSIX file system. Nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = partial(hadoop_path, spark)
        self._files = get_file_system(spark, path)
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def pattern(self) -> str:
        """Return a glob that matches the published commits."""
        return self.path_of("[^_.]*")

    def create(self) -> None:
        """Create the directory if it is missing, for readers that require an existing path."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path_of(name)))

    def names(self) -> list[str]:
        """Return the sorted names of the published commits."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path(self.path))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self) -> list["CommitFolder"]:
        return [CommitFolder(self._spark, self.path_of(name)) for name in self.names()]

    def commit(
        self,
        rows: DataFrame,
        name: str,
        write: Writer = write_parquet,
        metadata: Mapping | None = None,
    ) -> bool:
        """Publish ``rows`` as commit ``name``. If it already exists, leave it and return False.

        ``metadata`` is stored as JSON and published atomically with the data.
        """
        if self.has(name):
            return False
        staging_name = f"_pending-{uuid.uuid4().hex}"
        write(rows, self.path_of(staging_name))
        if metadata:
            write_json(
                self._spark, self.path_of(f"{staging_name}/{_METADATA_FILE}"), metadata
            )
        return self._publish(staging_name, name)

    def latest_notes(self) -> dict:
        """Return the metadata of the last commit in name order."""
        names = self.names()
        return (
            read_json(self._spark, self.path_of(f"{names[-1]}/{_METADATA_FILE}"))
            if names
            else {}
        )

    def _publish(self, staging_name: str, name: str) -> bool:
        source, target = (
            self._hadoop_path(self.path_of(part)) for part in (staging_name, name)
        )
        if self._files.rename(source, target):
            # If a concurrent writer committed this name first, the rename has moved the staging
            # directory inside that commit, where its underscore prefix hides it from readers.
            return not self.has(f"{name}/{staging_name}")
        if self.has(name):
            return False
        raise OSError(f"Could not publish {self.path_of(name)}.")
