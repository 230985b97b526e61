"""Join stock closes to same-day index levels, regardless of arrival order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct

from quotemill.layers.benchmarks import BENCHMARKS, pivot_benchmark_closes
from quotemill.maintenance.histories import build_batch_date_filter, quarterly_table
from quotemill.operators.bars import (
    BAR_KEY,
    CLOSE_PRECEDENCE,
    deduplicate_by_key,
    rename_price_columns,
)
from quotemill.session import cached
from quotemill.sources.schemas import INDICES
from quotemill.streaming.job import CLOSE_SCHEMA, LAYER, StreamJob
from quotemill.warehouse import Warehouse


class BenchmarkJoin(StreamJob):
    """Upserts a row whenever its close or one of its index levels changes.

    A stream-stream join would need a watermark to emit unmatched rows, and couldn't update them.
    Instead, one query unions both streams and stores the levels in a table with one row per date.
    """

    name = "closes_with_benchmarks"

    def __init__(
        self, warehouse: Warehouse, benchmarks: Mapping[str, str] = BENCHMARKS
    ) -> None:
        super().__init__(warehouse)
        self.benchmarks = benchmarks
        self.columns = [f"{name}_close" for name in benchmarks]
        levels_schema = ", ".join(f"{column} double" for column in self.columns)
        schema = f"{CLOSE_SCHEMA}, {levels_schema}"
        self.table = quarterly_table(warehouse, LAYER, self.name, schema)
        self.levels = warehouse.snapshot(
            LAYER, "index_levels", f"date date, {levels_schema}"
        )

    def source(self) -> DataFrame:
        stocks = self.arriving_closes().withColumn("is_index", lit(False))
        # Null out ingested_at so deduplication keeps the highest index close, as in the daily mart.
        indices = (
            self.arriving_closes(INDICES)
            .filter(col("ticker").isin(*self.benchmarks.values()))
            .withColumns(
                {"is_index": lit(True), "ingested_at": lit(None).cast("timestamp")}
            )
        )
        return stocks.unionByName(indices)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_by_key(batch, [*BAR_KEY, "is_index"], CLOSE_PRECEDENCE)
        ) as incoming:
            levels = self._raise_levels(incoming.filter("is_index"))
            self.table.upsert(self._changes(incoming, levels), batch_id)

    def result(self) -> DataFrame:
        return rename_price_columns(self.table.read()).drop("ingested_at")

    def _raise_levels(self, index_closes: DataFrame) -> DataFrame:
        """Store and return the maximum level per index and date. Idempotent, so safe to retry."""
        combined = self.levels.read().unionByName(
            pivot_benchmark_closes(index_closes, self.benchmarks)
        )
        max_levels = combined.groupBy("date").agg(
            *[F.max(level).alias(level) for level in self.columns]
        )
        return self.levels.replace(max_levels)

    def _changes(self, incoming: DataFrame, levels: DataFrame) -> DataFrame:
        """Return new and changed rows, reading existing rows only for the batch's dates.

        ``levels`` has one row per date, so it is small enough to broadcast.
        """
        bar = struct(*CLOSE_PRECEDENCE)
        row = struct(*CLOSE_PRECEDENCE, *self.columns)
        existing = self.table.read(build_batch_date_filter(incoming))
        existing = existing.select(
            *BAR_KEY, bar.alias("stored_bar"), row.alias("stored_row")
        )
        new_bars = incoming.filter(~col("is_index")).select(
            *BAR_KEY, bar.alias("new_bar")
        )
        return (
            existing.join(new_bars, BAR_KEY, "full")
            .withColumn("winner", greatest("stored_bar", "new_bar"))
            .select(*BAR_KEY, "winner.*", "stored_row")
            .join(broadcast(levels), "date", "left")
            .filter(~row.eqNullSafe(col("stored_row")))
        )
