"""Live boards: summary tables with one row per stock.

Bars can be corrected but are never deleted, so a bar that falls out of a stock's lookback window
is never needed again. Each row therefore stores the bars in that window, and an update needs only
the existing row and the incoming rows, regardless of the length of the history.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    lead,
    row_number,
    stddev_samp,
    struct,
    when,
)

from quotemill.functions.numeric import (
    annualize_volatility,
    log_change,
    pct_change,
    round_half_up,
)
from quotemill.operators.bars import deduplicate_closes
from quotemill.operators.rolling import STANDARD_WINDOWS
from quotemill.operators.series import last_by_date
from quotemill.streaming.job import LAYER, StreamJob
from quotemill.warehouse import Warehouse

_RECENT_SCHEMA = "array<struct<date: date, ingested_at: timestamp, close: double>>"


class Board(StreamJob):
    """Upserts a row for each stock in the batch, computed from its latest ``depth`` bars."""

    depth: ClassVar[int]
    figures_schema: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = (
            f"ticker string, date date, {self.figures_schema}, recent {_RECENT_SCHEMA}"
        )
        self.table = warehouse.keyed(LAYER, self.name, schema, ["ticker"])

    @abstractmethod
    def figures(self) -> list[Column]:
        """Return aggregate expressions over a stock's recent bars.

        Each bar has ``prev_close`` and ``age``, which is 1 for the latest bar.
        """

    def source(self) -> DataFrame:
        return self.arriving_closes()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_tickers = batch.select("ticker").distinct()
        existing = self.table.read().join(batch_tickers, "ticker", "left_semi")
        recency_window = Window.partitionBy("ticker").orderBy(desc("date"))
        updates = (
            deduplicate_closes(
                existing.select("ticker", inline("recent")).unionByName(batch)
            )
            .withColumn("age", row_number().over(recency_window))
            .withColumn("prev_close", lead("close").over(recency_window))
            .filter(col("age") <= self.depth)
            .groupBy("ticker")
            .agg(
                F.max("date").alias("date"),
                *self.figures(),
                collect_list(struct("date", "ingested_at", "close")).alias("recent"),
            )
        )
        self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")


class QuoteBoard(Board):
    """Maintains each stock's latest close and its return since the previous close."""

    name = "latest_quotes"
    depth = 2
    figures_schema = (
        "close_price double, prev_close_price double, daily_return_pct double, "
        "ingested_at timestamp"
    )

    def figures(self) -> list[Column]:
        close = last_by_date("close")
        prev_close = last_by_date("prev_close")
        return [
            close.alias("close_price"),
            prev_close.alias("prev_close_price"),
            round_half_up(pct_change(close, prev_close)).alias("daily_return_pct"),
            last_by_date("ingested_at").alias("ingested_at"),
        ]


class RiskBoard(Board):
    """Computes rolling metrics for each stock's latest bar only."""

    name = "rolling_risk"
    depth = STANDARD_WINDOWS.high + 1
    figures_schema = (
        "volatility_30d double, sma_30d double, sma_90d double, high_52w double, "
        "drawdown_pct double"
    )

    def figures(self) -> list[Column]:
        def limit_to_window(num_bars: int, value: Column) -> Column:
            return when((col("age") <= num_bars) & isnotnull("prev_close"), value)

        close = col("close")
        log_return = round_half_up(log_change(close, col("prev_close")))
        high = F.max(limit_to_window(STANDARD_WINDOWS.high, close))
        return [
            round_half_up(
                annualize_volatility(stddev_samp(limit_to_window(30, log_return)))
            ).alias("volatility_30d"),
            round_half_up(avg(limit_to_window(30, close))).alias("sma_30d"),
            round_half_up(avg(limit_to_window(90, close))).alias("sma_90d"),
            high.alias("high_52w"),
            round_half_up(pct_change(last_by_date(close), high)).alias("drawdown_pct"),
        ]

    def result(self) -> DataFrame:
        """Return the board without single-bar stocks, which are stored but have no metrics yet."""
        return super().result().filter(isnotnull("high_52w"))
