"""Risk-reward backtest of volatility-sorted portfolios, rebalanced monthly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    lag,
    lead,
    ln,
    product,
    row_number,
    stddev_samp,
    struct,
    trunc,
    when,
)

from quotemill.functions.numeric import annualize_volatility, round_half_up
from quotemill.operators.actions import holding_value, with_actions
from quotemill.operators.ranking import with_position
from quotemill.operators.series import (
    ticker_window,
    lag_bars,
    trailing_window,
    last_by_date,
)
from quotemill.session import checkpoint_dataframe

NUM_PORTFOLIOS = 5
VOLATILITY_BARS = 30

# Daily growth outside this range is treated as a bad tick or unreported split and replaced with 1.
PLAUSIBLE_GROWTH_RANGE = (0.6, 1.5)


def build_volatility_portfolios(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute size, entrants, total return and index level per month and volatility quintile.

    Stocks are ranked on data available at the previous month end, so those that stop trading during
    the month are still included, which avoids survivorship bias. Portfolios are equal-weighted.
    """
    monthly_df = checkpoint_dataframe(_compute_monthly_stock_metrics(closes, actions))
    # Both broadcast tables have only one row per month.
    trading_months = broadcast(
        monthly_df.select(col("month").alias("month_start")).distinct()
    )
    members = monthly_df.dropna(subset="volatility").join(
        trading_months, "month_start", "left_semi"
    )
    sort_key = struct("month_start", "volatility", "ticker")
    ranked_df = with_position(
        members.withColumn("order", sort_key), "order", "position"
    )
    monthly_counts = members.groupBy("month_start").count()
    month_offset = F.sum("count").over(Window.orderBy("month_start")) - col("count")
    monthly_counts = broadcast(monthly_counts.withColumn("before", month_offset))

    quintile = ceil(NUM_PORTFOLIOS * (col("position") - col("before")) / col("count"))
    month_window = Window.partitionBy("ticker").orderBy("month_start")
    is_same_quintile = (lag("month_start").over(month_window) == col("month")) & (
        lag("quintile").over(month_window) == col("quintile")
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("month_start")
    return (
        ranked_df.join(monthly_counts, "month_start")
        .withColumn("quintile", quintile.cast("int"))
        .withColumn("stayed", is_same_quintile)
        .groupBy("month_start", "quintile")
        .agg(
            count("*").alias("stocks"),
            (count("*") - count_if("stayed")).alias("entrants"),
            avg(100 * (col("next_growth") - 1)).alias("return_pct"),
        )
        .withColumn(
            "index_level",
            100 * product(1 + col("return_pct") / 100).over(cumulative_window),
        )
    )


def _compute_monthly_stock_metrics(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute month-end volatility and next-month growth per stock and ``month`` with a bar."""
    growth = col("growth")
    rolling_stddev = stddev_samp(100 * ln(growth)).over(
        trailing_window(VOLATILITY_BARS)
    )
    is_full_window = row_number().over(ticker_window()) > VOLATILITY_BARS
    month_window = Window.partitionBy("ticker").orderBy("month")
    has_next_month = lead("month").over(month_window) == col("month_start")
    return (
        with_actions(closes, actions)
        .withColumn("growth", holding_value() / lag_bars("close"))
        .withColumn(
            "growth",
            when(growth.between(*PLAUSIBLE_GROWTH_RANGE), growth).otherwise(1.0),
        )
        .withColumn("deviation", when(is_full_window, rolling_stddev))
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(
            round_half_up(annualize_volatility(last_by_date("deviation"))).alias(
                "volatility"
            ),
            product(growth).alias("growth"),
        )
        .withColumn("month_start", add_months("month", 1))
        .withColumn(
            "next_growth",
            when(has_next_month, lead(growth).over(month_window)).otherwise(1.0),
        )
    )
