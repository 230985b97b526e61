"""Drawdown alerts that are re-evaluated when the underlying data is corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from quotemill.maintenance.histories import (
    get_bars_around_changes,
    history_table,
    build_batch_date_filter,
    quarterly_table,
)
from quotemill.operators.bars import (
    BAR_KEY,
    CLOSE_PRECEDENCE,
    deduplicate_closes,
    rename_price_columns,
)
from quotemill.operators.rolling import STANDARD_WINDOWS, with_rolling_metrics
from quotemill.operators.series import lag_bars
from quotemill.session import checkpoint_dataframe
from quotemill.streaming.job import CLOSE_SCHEMA, LAYER, StreamJob
from quotemill.warehouse import Warehouse

ALERT_BELOW_PCT = -20

# An alert depends on the rolling windows of both the current and the previous bar.
_LOOKBACK_BARS = STANDARD_WINDOWS.high + 1

_METRIC_COLUMNS = ("close", "high_52w", "drawdown_pct")
_ALERT_SCHEMA = (
    "ticker string, date date, close double, high_52w double, drawdown_pct double"
)


def with_breaches(
    closes: DataFrame, threshold_pct: float = ALERT_BELOW_PCT
) -> DataFrame:
    """Add the 52-week high, drawdown, and ``is_breach`` where it crosses below the threshold."""
    drawdown = col("drawdown_pct")
    is_breach = (drawdown < threshold_pct) & (lag_bars(drawdown) >= threshold_pct)
    return (
        with_rolling_metrics(closes)
        .withColumnRenamed("drawdown_from_52w_high_pct", "drawdown_pct")
        .select(
            *closes.columns,
            "high_52w",
            drawdown,
            is_breach.eqNullSafe(True).alias("is_breach"),
        )
    )


class DrawdownAlerts(StreamJob):
    """Maintains the active alerts, inserting, updating and deleting them as rows arrive.

    A late bar can invalidate an old alert, so the job stores one close per bar in its own narrow
    table. It re-evaluates the bars whose lookback includes a change and writes only changed alerts.
    """

    name = "drawdown_alerts"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = quarterly_table(warehouse, LAYER, self.name, _ALERT_SCHEMA)
        self.closes = history_table(
            warehouse, LAYER, f"{self.name}_closes", CLOSE_SCHEMA
        )

    def source(self) -> DataFrame:
        return self.arriving_closes()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = deduplicate_closes(batch)
        partitions = self.closes.make_room(batch)
        bars = get_bars_around_changes(
            self.closes, incoming, CLOSE_PRECEDENCE, _LOOKBACK_BARS, partitions
        )
        evaluated_bars = checkpoint_dataframe(
            with_breaches(bars).filter(col("since_change") <= _LOOKBACK_BARS)
        )
        # Write the closes last: once they are stored, a retried batch is not detected as a change.
        self.table.upsert(
            self._changes(evaluated_bars), batch_id, removed="is_withdrawn"
        )
        self.closes.upsert(evaluated_bars.filter(col("since_change") <= 1), batch_id)

    def result(self) -> DataFrame:
        return rename_price_columns(self.table.read())

    def _changes(self, evaluated_bars: DataFrame) -> DataFrame:
        metrics = struct(*_METRIC_COLUMNS)
        active_alerts = self.table.read(build_batch_date_filter(evaluated_bars)).select(
            *BAR_KEY, metrics.alias("standing")
        )
        return (
            evaluated_bars.join(active_alerts, BAR_KEY, "left")
            .filter(~when(col("is_breach"), metrics).eqNullSafe(col("standing")))
            .withColumn("is_withdrawn", ~col("is_breach"))
        )
