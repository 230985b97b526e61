"""Access to the input tables for jobs and queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quotemill.functions.text import may_match_ticker
from quotemill.operators.actions import get_latest_actions
from quotemill.operators.bars import (
    BAR_KEY,
    CLOSE_PRECEDENCE,
    get_latest_bars,
    get_latest_closes,
)
from quotemill.operators.partitions import (
    MIN_PARTITIONS,
    repartition_by_ticker,
    choose_partition_count,
)
from quotemill.sources.files import read_files, stream_files
from quotemill.sources.schemas import FEEDS, INPUT_SCHEMAS, STOCKS, Feed


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas and provides deduplicated bars.

    Each table is read from ``<folder>/<name>.<format>`` (a file or a directory), unless
    ``elsewhere`` overrides its location with Parquet paths. ``current_bars`` holds previously
    compacted stock bars, and ``daily_mart`` is a mart built from the same raw rows. If they are
    omitted, everything is computed from the raw rows.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    elsewhere: Mapping[str, Sequence[str]] = field(default_factory=dict)
    current_bars: DataFrame | None = None
    daily_mart: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, tables: "Tables") -> "Dataset":
        return tables if isinstance(tables, cls) else cls(spark, tables)

    def paths(self, table: str) -> Sequence[str]:
        default_path = f"{str(self.folder).rstrip('/')}/{table}.{self.format}"
        return self.elsewhere.get(table, [default_path])

    def read(self, table: str) -> DataFrame:
        return read_files(self.spark, *self._files(table))

    def stream(self, table: str) -> DataFrame:
        return stream_files(self.spark, *self._files(table))

    def raw(self, feed: Feed = STOCKS) -> DataFrame:
        return self.read(feed.raw_table)

    def raw_tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    def offer(self, feed: Feed = STOCKS) -> tuple[DataFrame, DataFrame]:
        """Return the inputs for a load: the landed vendor bars and the tracked tickers."""
        return self.read(feed.vendor_table), self.read(feed.tracked_table)

    def sectors(self) -> DataFrame:
        return self.read("sectors")

    def companies(self) -> DataFrame:
        """Return the company list, co-partitioned with stock bars so joins don't reshuffle them."""
        return repartition_by_ticker(self.sectors().distinct(), self._stock_partitions)

    def actions(self) -> DataFrame:
        """Return deduplicated corporate actions, one row per split or dividend."""
        return get_latest_actions(self.read("vendor_actions"))

    def closes_and_actions(self) -> tuple[DataFrame, DataFrame]:
        """Return stock closes and corporate actions, co-partitioned by ticker."""
        num_partitions = self._stock_partitions
        return repartition_by_ticker(
            self.closes(), num_partitions
        ), repartition_by_ticker(self.actions(), num_partitions)

    def closes(self, feed: Feed = STOCKS, *, gathered: bool = True) -> DataFrame:
        """Return deduplicated closes, one per ticker and date.

        If ``gathered`` is true, stocks are repartitioned by ticker into partitions of bounded size.
        Jobs without window functions can disable it to skip that shuffle.

        Deduplicating first sorts all rows twice, in tasks that grow with the table. Large tables
        are therefore shuffled directly by ticker, at the cost of an extra scan to detect skew.
        """
        if feed is STOCKS and self.current_bars is not None:
            return self.current_bars.select(*BAR_KEY, *CLOSE_PRECEDENCE)
        if gathered and feed is STOCKS and self._needed_partitions > MIN_PARTITIONS:
            return get_latest_closes(self.raw(), partitions=self._stock_partitions)
        closes = get_latest_closes(self.raw(feed), feed)
        return (
            repartition_by_ticker(closes, self._stock_partitions)
            if gathered and feed is STOCKS
            else closes
        )

    def bars(
        self, feed: Feed = STOCKS, include_name: bool = False, *, gathered: bool = True
    ) -> DataFrame:
        """Return one full bar per ticker and date. See ``closes`` for the ``gathered`` option."""
        if feed is STOCKS and self.current_bars is not None:
            return (
                self.current_bars
                if include_name
                else self.current_bars.drop(feed.name_column)
            )
        bars = get_latest_bars(self.raw(feed), feed, include_name)
        return (
            repartition_by_ticker(bars, self._stock_partitions)
            if gathered and feed is STOCKS
            else bars
        )

    def bars_of(self, ticker: str) -> DataFrame:
        """Return the bars for a normalized ticker, using predicate pushdown to skip row groups."""
        if self.current_bars is not None:
            return self.bars().filter(col("ticker") == ticker)
        return get_latest_bars(self.raw().filter(may_match_ticker(ticker))).filter(
            col("ticker") == ticker
        )

    @cached_property
    def _stock_partitions(self) -> int:
        """Partition count that bounds the bars per task, with at least one partition per core."""
        return max(self._needed_partitions, self.spark.sparkContext.defaultParallelism)

    @cached_property
    def _needed_partitions(self) -> int:
        return choose_partition_count(
            self.raw() if self.current_bars is None else self.current_bars
        )

    def _files(self, table: str) -> tuple[Sequence[str], StructType, str]:
        file_format = "parquet" if table in self.elsewhere else self.format
        return self.paths(table), StructType.fromDDL(INPUT_SCHEMAS[table]), file_format


# Input to a named query: a directory of Parquet tables, or a Dataset.
Tables = str | Dataset
