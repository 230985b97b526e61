"""Series for the price, volume and volatility charts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
)

from quotemill.functions.numeric import mean_of_metric, rebase_to_100
from quotemill.functions.text import as_ticker
from quotemill.layers.performance import STOCK_ROW
from quotemill.operators.bars import rename_price_columns
from quotemill.operators.rolling import with_crossovers, with_rolling_metrics
from quotemill.operators.series import (
    ticker_window,
    has_return,
    first_by_date,
    last_by_date,
)

CANDLE_PERIODS = ("week", "month")

DEEP_DIVE_MEASURES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "sma_30d",
    "sma_90d",
    "golden_cross",
    "death_cross",
)


def build_volatility_heatmap(metrics: DataFrame) -> DataFrame:
    """Compute the mean 30-day volatility per stock and calendar month."""
    return (
        metrics.groupBy("ticker", trunc("date", "month").alias("month_start"))
        .agg(
            count("volatility_30d").alias("readings"),
            mean_of_metric(col("volatility_30d")).alias("avg_volatility_30d"),
        )
        .filter(col("readings") > 0)
    )


def deep_dive(bars: DataFrame) -> DataFrame:
    """Build candles with moving averages and crossover flags from a single stock's bars."""
    metrics = with_crossovers(with_rolling_metrics(bars)).filter(has_return())
    return rename_price_columns(metrics).select("date", *DEEP_DIVE_MEASURES)


def read_mart_for_ticker(daily_mart: DataFrame, ticker: str) -> DataFrame:
    """Filter the stored daily mart to one stock. Bucket pruning limits the scan to its bucket."""
    return daily_mart.filter(
        (col("ticker") == as_ticker(ticker)) & (col("row_type") == STOCK_ROW)
    )


def resample_candles(
    bars: DataFrame, periods: Sequence[str] = CANDLE_PERIODS
) -> DataFrame:
    """Resample daily bars to each of ``periods``: 'week', 'month', 'quarter' or 'year'."""
    period_structs = [
        struct(lit(period).alias("period"), trunc("date", period).alias("period_start"))
        for period in periods
    ]
    # Repartition before exploding by period so that each bar is shuffled only once.
    return (
        bars.repartition("ticker")
        .select("*", inline(array(*period_structs)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            first_by_date("open").alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            last_by_date("close").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )


def find_activity_spikes(
    bars: DataFrame,
    lookback: int = 30,
    volume_factor: float = 3,
    range_factor: float = 2,
) -> DataFrame:
    """Find bars whose volume and price range both exceed a multiple of their trailing average."""
    trailing_window = ticker_window().rowsBetween(-lookback, -1)
    baseline_columns = {
        "bar_no": row_number().over(ticker_window()),
        "usual_volume": avg("volume").over(trailing_window),
        "usual_range": avg("range_pct").over(trailing_window),
    }
    return (
        bars.withColumn("range_pct", 100 * (col("high") - col("low")) / col("close"))
        .withColumns(baseline_columns)
        .filter(col("bar_no") > lookback)
        .filter((col("usual_volume") > 0) & (col("usual_range") > 0))
        .select(
            *("ticker", "date", "volume", "range_pct"),
            try_divide("volume", "usual_volume").alias("volume_ratio"),
            try_divide("range_pct", "usual_range").alias("range_ratio"),
        )
        .filter(
            (col("volume_ratio") > volume_factor) & (col("range_ratio") > range_factor)
        )
    )


def rebase_series_from_day(closes: DataFrame, day: date, row_type: str) -> DataFrame:
    """Return each series from ``day`` onward, rebased to its last close on or before that day."""
    base_closes = (
        closes.filter(col("date") <= day)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("base_date"), last_by_date("close").alias("base_close")
        )
    )
    return (
        closes.filter(col("date") >= day)
        .join(base_closes, "ticker")
        .select(
            lit(row_type).alias("row_type"),
            *("ticker", "date", "base_date"),
            rebase_to_100(col("close"), col("base_close")).alias("normalized_price"),
        )
    )
