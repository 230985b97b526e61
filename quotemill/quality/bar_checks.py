"""Checks for anomalies that remain in cleaned bars: gaps, halts, price jumps and invalid values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    row_number,
    when,
)

from quotemill.functions.text import matching_labels
from quotemill.operators.actions import SPLIT, with_actions
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.joins import join_as_of
from quotemill.operators.series import expanding_window, lag_bars, lead_bars
from quotemill.sources.schemas import BAR_VALUES, PRICES

MIN_FLAT_BARS = 5

# Bounds on the ratio of two closes. A ratio outside the first range is a price jump; one inside the
# second counts as the same price level.
NORMAL_PRICE_RATIO_BOUNDS = (0.6, 1.5)
SAME_LEVEL_RATIO_BOUNDS = (0.8, 1.25)


def violated_rules() -> Column:
    """Return an array column naming every OHLCV rule that a bar violates."""
    open_price, high, low, close = map(col, PRICES)
    volume = col("volume")
    return matching_labels(
        {
            "high_below_low": high < low,
            "open_outside_range": ~open_price.between(low, high),
            "close_outside_range": ~close.between(low, high),
            "low_not_positive": low <= 0,
            "bad_volume": volume.isNull() | (volume < 0),
        }
    )


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule."""
    return bars.select(*BAR_KEY, explode(violated_rules()).alias("rule"), *BAR_VALUES)


def find_trading_day_gaps(
    closes: DataFrame, index_closes: DataFrame, calendar_ticker: str
) -> DataFrame:
    """Find ranges of missing trading days between a stock's consecutive bars.

    Trading days are the dates with a close for the index ``calendar_ticker``. They are numbered, so
    gaps are measured by subtraction without expanding each stock to a full calendar.
    """
    trading_days = index_closes.filter(col("ticker") == calendar_ticker).select(
        col("ticker").alias("calendar"),
        col("date").alias("trading_day"),
        row_number().over(Window.partitionBy("ticker").orderBy("date")).alias("day_no"),
    )

    def with_trading_day(df: DataFrame, as_of_date: Column) -> DataFrame:
        return join_as_of(df, as_of_date, trading_days, "trading_day", ["calendar"])

    candidate_gaps = (
        closes.select(*BAR_KEY, lag_bars("date").alias("prev_date"))
        .filter(datediff("date", "prev_date") > 1)
        .withColumn("calendar", lit(calendar_ticker))
    )
    gap_ends = with_trading_day(candidate_gaps, date_sub("date", 1)).withColumnsRenamed(
        {"trading_day": "gap_end", "day_no": "last_day_no"}
    )
    prev_day_no = coalesce("day_no", lit(0))
    gap_lengths = with_trading_day(gap_ends, col("prev_date")).select(
        "ticker",
        "gap_end",
        (prev_day_no + 1).alias("day_no"),
        (col("last_day_no") - prev_day_no).cast("bigint").alias("missing_days"),
    )
    return (
        gap_lengths.filter(col("missing_days") > 0)
        .join(broadcast(trading_days), "day_no")
        .select(
            "ticker", col("trading_day").alias("gap_start"), "gap_end", "missing_days"
        )
    )


def find_flat_runs(bars: DataFrame, min_bars: int = MIN_FLAT_BARS) -> DataFrame:
    """Find runs of bars with the same close, which suggest a trading halt or a stale quote."""
    is_run_start = ~col("close").eqNullSafe(col("prev_close"))
    return (
        bars.withColumns(
            {"prev_close": lag_bars("close"), "is_latest": lead_bars("date").isNull()}
        )
        .withColumn(
            "start_date",
            F.max(when(is_run_start, col("date"))).over(expanding_window()),
        )
        .groupBy("ticker", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            F.max("close").alias("close_price"),
            count_if(col("volume") == 0).alias("zero_volume_bars"),
            bool_or("is_latest").alias("ongoing"),
        )
        .filter(col("bars") >= min_bars)
    )


def classify_price_jumps(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Classify extreme one-day moves as a split, a spike, a rebound from one, or unexplained."""
    close = col("close")
    prev_close = col("prev_close")
    cause = (
        when(col("splits") > 0, "split")
        .when(
            (col("next_close") / prev_close).between(*SAME_LEVEL_RATIO_BOUNDS), "spike"
        )
        .when(
            (close / col("close_before_prev")).between(*SAME_LEVEL_RATIO_BOUNDS),
            "rebound",
        )
        .otherwise("unexplained")
    )
    neighboring_closes = {
        "close_before_prev": lag_bars("close", 2),
        "prev_close": lag_bars("close"),
        "next_close": lead_bars("close"),
    }
    return (
        with_actions(closes, actions.filter(col("kind") == SPLIT))
        .withColumns(neighboring_closes)
        .select(
            *BAR_KEY, (close / prev_close).alias("price_ratio"), cause.alias("cause")
        )
        .filter(~col("price_ratio").between(*NORMAL_PRICE_RATIO_BOUNDS))
    )
