"""Table types for the three write modes: append, replace and upsert.

Every write is a single atomic commit, so an interrupted job leaves the table unchanged and a
retried job detects its own earlier commit.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from quotemill.sources.commits import CommitFolder, Writer, write_parquet
from quotemill.sources.files import create_empty_dataframe, read_files, stream_files

# A versioned commit holds either a delta or, with this suffix, a full snapshot of its table.
_FULL_SUFFIX = "-full"
_VERSION_PATTERN = re.compile(rf"v(\d+)(?:{_FULL_SUFFIX})?")


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table between this job's read and its write."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select([col(field.name).cast(field.dataType) for field in schema])


class AppendTable:
    """An append-only table with one commit per load, on top of an optional read-only history.

    Pass an existing table's paths as ``history`` to create a zero-copy clone. If the loads are
    registered as the catalog table ``listed_as``, views on it reflect each new load immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        history: Sequence[str] = (),
        listed_as: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.history = history
        self.listed_as = listed_as

    def append(self, df: DataFrame, load_name: str) -> bool:
        """Append ``df`` unless ``load_name`` is already committed. Return True if appended."""
        is_new = self.folder.commit(conform_to_schema(df, self.schema), load_name)
        if self.listed_as and self.spark.catalog.tableExists(self.listed_as):
            # Invalidate the session's cached file listing, as after any insert.
            self.spark.catalog.refreshTable(self.listed_as)
        return is_new

    def appended(self) -> DataFrame:
        """Read all loads, excluding the history. The result is empty before the first write."""
        if not self.folder.exists():
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        return read_files(self.spark, self.history, self.schema).unionByName(
            self.appended()
        )

    def parts(self) -> dict[str, str]:
        """Return load paths keyed by name and history paths keyed by a hash of their file list."""
        load_paths = {name: self.folder.path_of(name) for name in self.folder.names()}
        return {
            **{
                _digest(self.read_parts([path]).inputFiles()): path
                for path in self.history
            },
            **load_paths,
        }

    def read_parts(self, paths: Collection[str]) -> DataFrame:
        df = read_files(
            self.spark, [path for path in paths if path in self.history], self.schema
        )
        if load_paths := [path for path in paths if path not in self.history]:
            df = df.unionByName(
                self.spark.read.schema(self.schema).parquet(*load_paths)
            )
        return df

    def stream(self) -> DataFrame:
        """Stream the history and each load as it is committed."""
        return stream_files(
            self.spark, [*self.history, self.folder.pattern()], self.schema
        )

    def paths(self) -> list[str]:
        """Return the table's data paths, for use as the ``history`` of a zero-copy clone."""
        return (
            [*self.history, self.folder.pattern()]
            if self.folder.names()
            else [*self.history]
        )


class SnapshotTable:
    """A table that is fully replaced on each write. Readers of older snapshots are unaffected."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self.schema = schema

    def replace(
        self, df: DataFrame, write: Writer = write_parquet, notes: Mapping | None = None
    ) -> DataFrame:
        """Commit ``df`` as the new snapshot and return a DataFrame that reads from it."""
        names = self.folder.names()
        name = (
            _commit_name(_parse_version(names[-1]) + 1 if names else 0) + _FULL_SUFFIX
        )
        # An empty table may have no data files to infer the schema from.
        notes = {"schema": df.schema.toNullable().toDDL(), **(notes or {})}
        if not self.folder.commit(df, name, write, notes):
            raise ConcurrentWriteError(self.folder.path)
        return self.spark.read.schema(df.schema).parquet(self.folder.path_of(name))

    def location(self) -> str:
        """Return the path of the current snapshot."""
        names = self.folder.names()
        if not names:
            raise FileNotFoundError(f"{self.folder.path} has not been written yet.")
        return self.folder.path_of(names[-1])

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table with a declared schema reads as empty."""
        if self.schema and not self.folder.names():
            return create_empty_dataframe(self.spark, StructType.fromDDL(self.schema))
        schema = self.schema or self.folder.latest_notes().get("schema")
        return self.spark.read.load(self.location(), "parquet", schema)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by versioned upserts.

    An upsert writes only the changed rows, and a read merges these deltas into the latest full
    snapshot. After ``max_changes`` deltas, the next upsert compacts the table into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        write: Writer = write_parquet,
    ) -> None:
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._max_changes = max_changes
        self._write = write
        self._change_schema = f"{schema}, _removed boolean, _version bigint"

    def version(self) -> int | None:
        """Return the latest committed version, or None before the first upsert."""
        names = self.folder.names()
        return _parse_version(names[-1]) if names else None

    def has_applied(self, version: int) -> bool:
        latest = self.version()
        return latest is not None and version <= latest

    def upsert(
        self,
        df: DataFrame,
        version: int,
        removed: str | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``df`` by key, unless ``version`` has already been applied.

        ``removed`` names a boolean column that flags the keys to delete.
        """
        if self.has_applied(version):
            return
        is_removed = col(removed) if removed else lit(False)
        versioned = df.withColumns({"_removed": is_removed, "_version": lit(version)})
        changes = conform_to_schema(versioned, StructType.fromDDL(self._change_schema))
        name, write = _commit_name(version), self._write
        if self._needs_full_copy():
            changes = self._overlaid(self.read(), changes)
            name = name + _FULL_SUFFIX
            write = self._write_full_copy
        if not self.folder.commit(changes, name, write, notes):
            raise ConcurrentWriteError(self.folder.path)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table, applying ``key_filter`` to select rows by key before any shuffle."""
        paths = self._live_paths()
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        snapshot = key_filter(self._read_full_copy(paths[0])).select(self.schema.names)
        if len(paths) == 1:
            return snapshot
        reader = self.spark.read.schema(self._change_schema)
        changes = key_filter(reader.parquet(*paths[1:], recursiveFileLookup=True))
        values = struct(
            *[column for column in changes.columns if column not in self.keys]
        )
        latest = changes.groupBy(self.keys).agg(
            max_by(values, "_version").alias("latest")
        )
        return self._overlaid(snapshot, latest.select(*self.keys, "latest.*"))

    def _overlaid(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        columns = self.schema.names
        unchanged = self._untouched(existing, changes).select(columns)
        return unchanged.unionByName(changes.filter(~col("_removed")).select(columns))

    def _untouched(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing.join(changes, self.keys, "left_anti")

    def _needs_full_copy(self) -> bool:
        return not 0 < len(self._live_paths()) <= self._max_changes

    def _write_full_copy(self, df: DataFrame, path: str) -> None:
        self._write(df, path)

    def _read_full_copy(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )

    def _live_paths(self) -> list[str]:
        """Return the paths of the latest full snapshot and all later deltas, in order."""
        names = self.folder.names()
        return [
            self.folder.path_of(name)
            for name in names[_last_full_snapshot_index(names) :]
        ]


def list_superseded_commits(folder: CommitFolder) -> list[str]:
    """Return the paths of commits older than the latest full snapshot, excluding appended loads."""
    versions = [name for name in folder.names() if _VERSION_PATTERN.fullmatch(name)]
    return [
        folder.path_of(name) for name in versions[: _last_full_snapshot_index(versions)]
    ]


def _digest(names: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()


def _last_full_snapshot_index(names: Sequence[str]) -> int:
    return max(
        (i for i, name in enumerate(names) if name.endswith(_FULL_SUFFIX)), default=0
    )


def _commit_name(version: int) -> str:
    return f"v{version:018d}"


def _parse_version(name: str) -> int:
    return int(_VERSION_PATTERN.fullmatch(name)[1])
