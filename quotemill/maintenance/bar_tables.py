"""Keyed bar tables, bucketed by ticker so that upserts shuffle the batch but not stored bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_list, trunc

from quotemill.operators.bars import BAR_KEY
from quotemill.operators.partitions import (
    MIN_PARTITIONS,
    repartition_by_ticker,
    choose_partition_count,
)
from quotemill.sources.commits import COMPRESSION, write_parquet
from quotemill.sources.files import read_json, write_json
from quotemill.sources.tables import KeyedTable
from quotemill.warehouse import Warehouse

_LAYOUT_FILE = "_layout.json"


class BarTable(KeyedTable):
    """A table keyed by ticker and date whose full snapshot is bucketed by ticker.

    Reads return one partition per bucket and shuffle only the changes. With ``quarterly``, each
    file holds one quarter, so date filters can skip files. An unbucketed snapshot is read as is
    and rewritten by the next upsert.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: str,
        quarterly: bool = False,
    ) -> None:
        write = write_quarters if quarterly else write_parquet
        super().__init__(
            warehouse.spark, warehouse.path(layer, name), schema, BAR_KEY, write=write
        )
        self._warehouse = warehouse
        self._layer = layer
        self._quarterly = quarterly
        self._wanted_buckets = MIN_PARTITIONS

    def make_room(self, batch: DataFrame) -> int:
        """Set the target bucket count for an upsert, and return the batch's partition count.

        The bucket count can grow with each full snapshot. A batch too large for the current count
        triggers an early snapshot.
        """
        self._wanted_buckets = choose_partition_count(batch)
        if self._live_paths() and self._needs_full_copy():
            self._wanted_buckets = choose_partition_count(
                self.read().select().union(batch.select())
            )
        return self._next_buckets()

    def read(
        self, row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        n_buckets = self._stored_buckets()
        return super().read(
            lambda rows: repartition_by_ticker(row_filter(rows), n_buckets)
        )

    def _untouched(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys are not in ``changes_df``.

        Bucketing applies only if ticker is the sole join key, so changed dates are collected into
        an array per ticker. Its size is bounded by the number of calendar dates.
        """
        changed_dates = (
            changes_df.groupBy("ticker")
            .agg(collect_list("date"))
            .toDF("_ticker", "_dates")
        )
        is_changed = array_contains("_dates", col("date"))
        return stored_df.join(
            changed_dates, (col("ticker") == col("_ticker")) & is_changed, "left_anti"
        )

    def _needs_full_copy(self) -> bool:
        return (
            super()._needs_full_copy() or self._wanted_buckets > self._stored_buckets()
        )

    def _write_full_copy(self, rows: DataFrame, path: str) -> None:
        n_buckets = self._next_buckets()
        rows, partition_col = (
            (_with_quarter(rows), "quarter") if self._quarterly else (rows, None)
        )
        self._warehouse.write_buckets(
            self._layer,
            n_buckets,
            repartition_by_ticker(rows, n_buckets),
            path,
            partition_col,
        )
        write_json(self.spark, f"{path}/{_LAYOUT_FILE}", {"buckets": n_buckets})

    def _read_full_copy(self, path: str) -> DataFrame:
        if n_buckets := self._buckets_at(path):
            return self._warehouse.read_buckets(
                self._layer, n_buckets, self.schema, path
            )
        return super()._read_full_copy(path)

    def _next_buckets(self) -> int:
        return max(self._wanted_buckets, self._stored_buckets())

    def _stored_buckets(self) -> int:
        paths = self._live_paths()
        return self._buckets_at(paths[0]) if paths else 0

    def _buckets_at(self, path: str) -> int:
        return read_json(self.spark, f"{path}/{_LAYOUT_FILE}").get("buckets", 0)


def write_quarters(rows: DataFrame, path: str) -> None:
    """Write bars partitioned by quarter, with each file sorted by ticker and date."""
    sorted_df = _with_quarter(rows).sortWithinPartitions("quarter", *BAR_KEY)
    sorted_df.write.parquet(path, partitionBy="quarter", compression=COMPRESSION)


def _with_quarter(rows: DataFrame) -> DataFrame:
    return rows.withColumn("quarter", trunc("date", "quarter"))
