"""Warehouse storage layout: one directory and one catalog namespace per layer."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.dataset import Dataset
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.partitions import short_scans
from quotemill.session import new_scratch_path
from quotemill.sources.commits import COMPRESSION, CommitFolder, write_parquet
from quotemill.sources.schemas import FEEDS, STOCKS, Feed
from quotemill.sources.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    list_superseded_commits,
)

# The (layer, table name) of each mart.
DAILY_MART = ("marts", "stock_performance")
SUMMARY_MART = ("marts", "risk_return_summary")


@dataclass(frozen=True)
class Warehouse:
    """Stores tables at ``<root>/<layer>/<table>`` and registers them as ``<name>_<layer>.<table>``.

    If ``history`` is set, the raw tables start with the raw rows of that Parquet dataset, which are
    read in place and never modified.
    """

    spark: SparkSession
    root: str
    name: str = "quotemill"
    history: Dataset | None = None

    @classmethod
    def working_copy(cls, dataset: Dataset, root: str | None = None) -> "Warehouse":
        """Create a warehouse with ``dataset`` as its history, at ``root`` or a new scratch path."""
        if root:
            return cls(dataset.spark, root, history=dataset)
        name = f"trial_{uuid.uuid4().hex[:12]}"
        return cls(dataset.spark, new_scratch_path(dataset.spark), name, dataset)

    def path(self, *parts: str) -> str:
        return "/".join((str(self.root).rstrip("/"), *parts))

    def raw(self, feed: Feed) -> AppendTable:
        history = self.history.paths(feed.raw_table) if self.history else ()
        path = self.path("raw", feed.raw_table)
        identifier = self.identifier("raw", _loads(feed))
        return AppendTable(self.spark, path, feed.raw_schema, history, identifier)

    def raw_tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed).read() for feed in FEEDS}

    def as_dataset(self, landing: Dataset) -> Dataset:
        """Expose this warehouse's tables to named queries, using ``landing`` for the rest."""
        table_paths = {feed.raw_table: self.raw(feed).paths() for feed in FEEDS}
        seed = self.snapshot("seed", "sectors")
        if seed.folder.names():
            table_paths["sectors"] = [seed.location()]
        return replace(
            landing, elsewhere=table_paths, daily_mart=self.if_current(*DAILY_MART)
        )

    def snapshot(
        self, layer: str, table: str, schema: str | None = None
    ) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(layer, table), schema)

    def keyed(
        self, layer: str, table: str, schema: str, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(layer, table), schema, keys)

    def identifier(self, layer: str, relation: str) -> str:
        return f"`{self.name}_{layer}`.`{relation}`"

    def relation(self, layer: str, relation: str) -> DataFrame:
        """Read a published table or view through the catalog."""
        return self.spark.table(self.identifier(layer, relation))

    def publish_table(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        buckets: int | None = None,
        raw_parts: Iterable[str] | None = None,
    ) -> DataFrame:
        """Overwrite a table, register the new snapshot and return the catalog table.

        If ``buckets`` is set, bars are bucketed by ticker, which enables bucket pruning and avoids
        shuffles by ticker. ``df`` should already be partitioned the same way, or each task writes
        one file per bucket. ``raw_parts`` lists the raw stock table parts ``df`` was derived from.
        """
        snapshot = self.snapshot(layer, table)
        write_fn = (
            partial(self.write_buckets, layer, buckets) if buckets else write_parquet
        )
        source_parts = None if raw_parts is None else sorted(raw_parts)
        stored_df = snapshot.replace(
            df, write_fn, {"buckets": buckets, "raw_parts": source_parts}
        )
        self._list_table(layer, table, stored_df.schema, snapshot.location(), buckets)
        return self.relation(layer, table)

    def attach_table(self, layer: str, table: str) -> DataFrame:
        """Register a table written by an earlier run in the catalog and return it."""
        snapshot = self.snapshot(layer, table)
        buckets = snapshot.folder.latest_notes().get("buckets")
        self._list_table(
            layer, table, snapshot.read().schema, snapshot.location(), buckets
        )
        return self.relation(layer, table)

    def if_current(self, layer: str, table: str) -> DataFrame | None:
        """Return a stored table, or None if it is missing or predates the latest stock load."""
        source_parts = (
            self.snapshot(layer, table).folder.latest_notes().get("raw_parts")
        )
        is_current = source_parts == sorted(self.raw(STOCKS).parts())
        return self.attach_table(layer, table) if is_current else None

    def publish_view(self, layer: str, view: str, query: str) -> None:
        self._create_namespace(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(layer, view)} AS {query}"
        )

    def publish_raw(self, feed: Feed) -> str:
        """Register a raw table, including its history, in the catalog and return its identifier."""
        table, loads_name = self.raw(feed), _loads(feed)
        table.folder.create()
        self._list_table("raw", loads_name, table.schema, table.folder.path)
        sources = [
            self.identifier("raw", loads_name),
            *[f"parquet.`{path}`" for path in table.history],
        ]
        columns = ", ".join(table.schema.names)
        selects = [f"SELECT {columns} FROM {source}" for source in sources]
        self.publish_view("raw", feed.raw_table, " UNION ALL ".join(selects))
        return self.identifier("raw", feed.raw_table)

    def superseded_paths(self) -> list[str]:
        """Return paths of old snapshots and compacted changes for a retention policy to delete.

        Jobs never delete these themselves because other readers may still be using them.
        """
        layers = CommitFolder(self.spark, self.path()).subfolders()
        tables = [table for layer in layers for table in layer.subfolders()]
        return [path for table in tables for path in list_superseded_commits(table)]

    def write_buckets(
        self,
        layer: str,
        buckets: int,
        df: DataFrame,
        path: str,
        partition_col: str | None = None,
    ) -> None:
        """Write bars bucketed by ticker and optionally partitioned by ``partition_col``.

        Spark only buckets catalog tables, so a temporary one is created and dropped, leaving its
        files. Upstream scan tasks sort the raw bars, so those tasks are kept small.
        """
        self._create_namespace(layer)
        temp_table = self.identifier(layer, f"writing_{uuid.uuid4().hex}")
        writer = df.write.bucketBy(buckets, "ticker").sortBy(*BAR_KEY)
        with short_scans(self.spark):
            writer.saveAsTable(
                temp_table,
                "parquet",
                partitionBy=partition_col,
                path=path,
                compression=COMPRESSION,
            )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def read_buckets(
        self, layer: str, buckets: int, schema: StructType, path: str
    ) -> DataFrame:
        """Read ``write_buckets`` output. Bucketing is retained after the temp table is dropped."""
        temp_table = f"reading_{uuid.uuid4().hex}"
        self._list_table(layer, temp_table, schema, path, buckets)
        df = self.relation(layer, temp_table).select(schema.names)
        self.spark.sql(f"DROP TABLE {self.identifier(layer, temp_table)}")
        return df

    def _list_table(
        self,
        layer: str,
        table: str,
        schema: StructType,
        path: str,
        buckets: int | None = None,
    ) -> None:
        self._create_namespace(layer)
        catalog = self.spark.catalog
        identifier = self.identifier(layer, table)
        if catalog.tableExists(identifier):
            if (
                self.spark.table(identifier).schema.simpleString()
                != schema.simpleString()
            ):
                raise ValueError(
                    f"{identifier} is listed with other columns; drop it and rerun."
                )
            if self._listed_buckets(identifier) == buckets:
                self.spark.sql(f"ALTER TABLE {identifier} SET {self._location(path)}")
                catalog.refreshTable(identifier)
                return
            # Bucketing can't be altered in place. Dropping an external table keeps its files.
            if catalog.getTable(identifier).tableType == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {identifier}")
        bucket_clause = (
            f"CLUSTERED BY (ticker) INTO {buckets} BUCKETS" if buckets else ""
        )
        self.spark.sql(
            f"CREATE TABLE {identifier} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) {bucket_clause} {self._location(path)}"
        )

    def _listed_buckets(self, identifier: str) -> int | None:
        details = self.spark.sql(f"DESCRIBE EXTENDED {identifier}").collect()
        return next(
            (int(value) for name, value, _ in details if name == "Num Buckets"), None
        )

    def _create_namespace(self, layer: str) -> None:
        location = self._location(self.path(layer))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.name}_{layer}` {location}"
        )

    def _location(self, path: str) -> str:
        """Build a fully qualified LOCATION clause so it isn't resolved relative to the catalog."""
        qualified_path = CommitFolder(self.spark, path).path
        return "LOCATION '{}'".format(
            qualified_path.replace("\\", "\\\\").replace("'", "\\'")
        )


def _loads(feed: Feed) -> str:
    """Return the name of the catalog table holding a feed's raw loads, excluding history."""
    return f"{feed.raw_table}_loads"
