"""Align corporate actions (splits and dividends) with the bars they affect.

An ex-date need not be a trading day. To avoid a range join, bars and actions are unioned into one
sorted timeline per ticker, which takes only the shuffle that windows over the bars already need.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    lit,
    product,
    try_divide,
    when,
)

from quotemill.functions.numeric import is_finite
from quotemill.operators.bars import BAR_KEY, deduplicate_by_key
from quotemill.sources.schemas import PRICES

SPLIT = "split"
DIVIDEND = "dividend"


def get_latest_actions(raw_actions: DataFrame) -> DataFrame:
    """Return the latest valid record per split and dividend as ``ticker, date, kind, amount``."""
    amount = col("amount")
    valid = raw_actions.dropna(subset=["ticker", "ex_date"]).filter(
        col("kind").isin(SPLIT, DIVIDEND) & (amount > 0) & is_finite(amount)
    )
    latest = deduplicate_by_key(
        valid, ["ticker", "ex_date", "kind"], ["fetched_at", "amount"]
    )
    return latest.select("ticker", col("ex_date").alias("date"), "kind", "amount")


def with_actions(
    bars: DataFrame, actions: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Add the actions since the previous bar: ``split_ratio``, ``dividend`` and their counts.

    Each action is assigned to the first bar on or after its date. Bars without actions get a ratio
    of 1, and 0 for ``dividend``, ``splits`` and ``dividends``. ``partitions`` sets the partition
    count of the shuffle by ticker, so that it can match the output table's bucket count.
    """
    value_columns = [column for column in bars.columns if column not in BAR_KEY]
    bar_date = F.min(when(_is_bar(), col("date"))).over(_reverse_event_window())
    timeline = bars.unionByName(actions, allowMissingColumns=True)
    if partitions:
        timeline = timeline.repartition(partitions, "ticker")
    return (
        timeline.withColumn("date", bar_date)
        .dropna(subset="date")
        .groupBy(BAR_KEY)
        .agg(
            *[F.max(column).alias(column) for column in value_columns],
            coalesce(product(_amount_of(SPLIT)), lit(1.0)).alias("split_ratio"),
            coalesce(F.sum(_amount_of(DIVIDEND)), lit(0.0)).alias("dividend"),
            count(_amount_of(SPLIT)).alias("splits"),
            count(_amount_of(DIVIDEND)).alias("dividends"),
        )
    )


def holding_value() -> Column:
    """Return the value of one share held since the previous bar. Requires ``with_actions``."""
    return (col("close") + col("dividend")) * col("split_ratio")


def back_adjust_prices(
    bars: DataFrame, actions: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Back-adjust OHLC prices for all later actions by dividing them by ``adjustment_factor``.

    The factor is the cumulative share multiplier from splits and reinvested dividends between the
    bar's close and the ticker's last bar. Volumes are not adjusted.
    """
    desc_window = Window.partitionBy("ticker").orderBy(desc("date"))
    bar_factor = (1 + col("dividend") / col("close")) * col("split_ratio")
    cumulative_factor = product(bar_factor).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_actions(bars, actions, partitions)
        .select(
            *bars.columns,
            coalesce(cumulative_factor, lit(1.0)).alias("adjustment_factor"),
        )
        .withColumns(
            {price: try_divide(price, "adjustment_factor") for price in PRICES}
        )
    )


def with_split_factor(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``split_factor``, the product of all of the ticker's splits after the bar's date."""
    timeline = bars.unionByName(
        actions.filter(col("kind") == SPLIT), allowMissingColumns=True
    )
    factor = coalesce(product("amount").over(_reverse_event_window()), lit(1.0))
    return (
        timeline.withColumn("split_factor", factor)
        .filter(_is_bar())
        .drop("kind", "amount")
    )


def _is_bar() -> Column:
    return col("kind").isNull()


def _amount_of(kind: str) -> Column:
    return when(col("kind") == kind, col("amount"))


def _reverse_event_window() -> WindowSpec:
    """Return a window over the current and later events. Actions occur before a same-day bar."""
    desc_window = Window.partitionBy("ticker").orderBy(
        desc("date"), asc_nulls_first("kind")
    )
    return desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
