"""Incremental refresh of the materialized rolling metrics table.

Each bar is stored with the ingestion timestamp used to deduplicate it. A refresh therefore reads
only new raw rows, compares them with stored bars, and fills the rest of each window from the table.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.dates import as_utc
from quotemill.layers.intermediate import VIEW_COLUMNS
from quotemill.maintenance.bar_tables import BarTable
from quotemill.maintenance.histories import get_bars_around_changes, history_table
from quotemill.operators.bars import BAR_PRECEDENCE, get_latest_bars
from quotemill.operators.rolling import STANDARD_WINDOWS, with_rolling_metrics
from quotemill.sources.schemas import STOCKS
from quotemill.sources.tables import AppendTable
from quotemill.warehouse import Warehouse

_SCHEMA = (
    f"{STOCKS.raw_schema}, daily_return_pct double, log_return_pct double, volatility_30d double, "
    "volatility_60d double, volatility_90d double, sma_30d double, sma_90d double, "
    "high_52w double, drawdown_from_52w_high_pct double"
)


def get_metrics_table(warehouse: Warehouse, layer: str = "curated") -> BarTable:
    """Return the target table for refreshes. Use ``read_metrics`` to read it."""
    return history_table(warehouse, layer, "rolling_metrics", _SCHEMA)


def read_metrics(table: BarTable) -> DataFrame:
    """Read the metrics, excluding each ticker's first bar (stored only for the next return)."""
    return (
        table.read()
        .filter(~col("is_first"))
        .selectExpr(*VIEW_COLUMNS["rolling_metrics"])
    )


def refresh_metrics(
    table: BarTable, raw_table: AppendTable, until: datetime | None = None
) -> None:
    """Merge unprocessed raw rows, optionally only those ingested before ``until``.

    Each upsert commits a watermark per load atomically with its rows. An interrupted refresh is
    reprocessed, a completed one is skipped, and a new load is picked up even with old timestamps.
    """
    committed_watermarks = table.folder.latest_notes()
    cutoff = as_utc(until).timestamp() if until else math.inf
    parts = raw_table.parts()
    watermarks = {name: committed_watermarks.get(name, -math.inf) for name in parts}
    pending_parts = [name for name in parts if watermarks[name] < cutoff]
    if not pending_parts:
        return

    batch = raw_table.read_parts([parts[name] for name in pending_parts])
    ingested_at = col("ingested_at")
    if math.isfinite(min_watermark := min(watermarks.values())):
        batch = batch.filter(ingested_at >= datetime.fromtimestamp(min_watermark, UTC))
    if until:
        batch = batch.filter(ingested_at < as_utc(until))
    version = 0 if table.version() is None else table.version() + 1
    new_watermarks = watermarks | dict.fromkeys(pending_parts, cutoff)
    table.upsert(compute_metric_updates(table, batch), version, notes=new_watermarks)


def compute_metric_updates(table: BarTable, batch: DataFrame) -> DataFrame:
    """Compute the rows to upsert for a raw batch: those whose windows contain a changed bar."""
    lookback = STANDARD_WINDOWS.longest
    precedence = [*BAR_PRECEDENCE, STOCKS.name_column]
    n_partitions = table.make_room(batch)
    incoming_df = get_latest_bars(batch, named=True, partitions=n_partitions)
    bars = get_bars_around_changes(
        table, incoming_df, precedence, lookback, n_partitions
    )
    return with_rolling_metrics(bars).filter(col("since_change") <= lookback)
