"""Split-adjusted closes, total returns and calendar-period returns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from quotemill.functions.numeric import pct_change
from quotemill.operators.actions import holding_value, with_actions, with_split_factor
from quotemill.operators.bars import BAR_KEY, CLOSE_PRECEDENCE, filter_valid_rows
from quotemill.operators.series import lag_bars, first_by_date, last_by_date


def compute_adjusted_closes(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Adjust each close for later splits, since the append-only store never restates prices."""
    return with_split_factor(closes, actions).select(
        *BAR_KEY,
        col("close").alias("close_price"),
        "split_factor",
        try_divide("close", "split_factor").alias("adjusted_close"),
    )


def compute_total_returns(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each stock's raw price growth and total growth with splits and reinvested dividends.

    The product of the daily price ratios telescopes, leaving price growth times the growth in
    shares held. The two results are therefore exactly equal for a stock with no corporate actions.
    """
    share_growth = holding_value() / col("close")
    price_growth = last_by_date("close") / first_by_date("prev_close")
    return (
        with_actions(closes, actions)
        .withColumn("prev_close", lag_bars("close"))
        .dropna(subset="prev_close")
        .groupBy("ticker")
        .agg(
            price_growth.alias("price_growth"),
            (price_growth * product(share_growth)).alias("total_growth"),
            F.sum("dividends").alias("dividends"),
            F.sum("splits").alias("splits"),
        )
    )


def compute_calendar_returns(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Compute 1-month, 3-month, year-to-date and 1-year returns ending on ``as_of``.

    The price as of a day comes from the highest-precedence row of the latest date on or before it.
    This is a single max aggregate over the raw rows, so each task shuffles one row per ticker.
    """
    end_date = lit(as_of)
    base_dates = {
        "1m": add_months(end_date, -1),
        "3m": add_months(end_date, -3),
        "ytd": lit(date(as_of.year - 1, 12, 31)),
        "1y": add_months(end_date, -12),
    }

    def price_as_of(cutoff: Column) -> Column:
        return F.max(when(col("date") <= cutoff, struct("date", *CLOSE_PRECEDENCE)))[
            "close"
        ]

    return_cols = [
        pct_change(price_as_of(end_date), price_as_of(base_date)).alias(
            f"return_{period}_pct"
        )
        for period, base_date in base_dates.items()
    ]
    valid_df = filter_valid_rows(raw_df.filter(col("date") <= end_date))
    return valid_df.groupBy("ticker").agg(
        F.max("date").alias("price_date"), *return_cols
    )
