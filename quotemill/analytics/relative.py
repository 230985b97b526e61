"""Stock performance relative to the benchmark indices.

Index closes are broadcast, since there is only one row per date for each of a few indices. Stock
bars are repartitioned before being fanned out per index, so each bar is shuffled only once
regardless of the number of indices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_samp,
    explode,
    first,
    lag,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from quotemill.functions.numeric import (
    TRADING_DAYS_PER_YEAR,
    annualize_volatility,
    log_change,
)
from quotemill.layers.benchmarks import BENCHMARKS
from quotemill.operators.joins import join_as_of

INDEX_TICKERS = tuple(BENCHMARKS.values())
MIN_OBSERVATIONS = 30

_PAIR_KEYS = ("ticker", "index_ticker")


def relative_strength(
    closes: DataFrame,
    index_closes: DataFrame,
    index_tickers: Sequence[str] = INDEX_TICKERS,
) -> DataFrame:
    """Compute each stock's daily relative strength against each index, rebased to 100.

    Index levels are forward-filled over holidays.
    """
    pairs = closes.repartition("ticker").withColumn(
        "index_ticker", explode(lit(list(index_tickers)))
    )
    index_levels = _levels(index_closes, index_tickers).withColumnRenamed(
        "date", "index_date"
    )
    cumulative_window = (
        Window.partitionBy(*_PAIR_KEYS)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    strength = (
        col("ratio") / first("ratio", ignorenulls=True).over(cumulative_window) * 100
    )
    return (
        join_as_of(pairs, col("date"), index_levels, "index_date", ["index_ticker"])
        .withColumn("ratio", col("close") / col("index_close"))
        .select(
            *_PAIR_KEYS,
            "date",
            "index_date",
            "index_close",
            strength.alias("relative_strength")
        )
    )


def compute_betas(
    closes: DataFrame,
    index_closes: DataFrame,
    index_tickers: Sequence[str] = INDEX_TICKERS,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Regress each stock's returns on each index's returns.

    Returns are computed between dates present in both series, so each pair spans the same period.
    """
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("date")
    stock_return = col("stock_return")
    index_return = col("index_return")

    def log_return(price_col: str) -> Column:
        return log_change(col(price_col), lag(price_col).over(pair_window))

    def stddev_or_null(returns: Column) -> Column:
        """Return the sample stddev, or null if constant, to avoid dividing by rounding error."""
        return when(F.min(returns) < F.max(returns), stddev_samp(returns))

    covariance = covar_samp(stock_return, index_return)
    beta = try_divide(
        covariance, stddev_or_null(index_return) * stddev_or_null(index_return)
    )
    return (
        closes.repartition("ticker")
        .join(broadcast(_levels(index_closes, index_tickers)), "date")
        .withColumns(
            {
                "stock_return": log_return("close"),
                "index_return": log_return("index_close"),
            }
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            count(stock_return).alias("observations"),
            beta.alias("beta"),
            (
                (avg(stock_return) - beta * avg(index_return)) * TRADING_DAYS_PER_YEAR
            ).alias("alpha_pct"),
            try_divide(
                covariance, stddev_or_null(stock_return) * stddev_or_null(index_return)
            ).alias("correlation"),
            annualize_volatility(stddev_samp(stock_return - index_return)).alias(
                "tracking_error_pct"
            ),
        )
        .filter(col("observations") >= min_observations)
    )


def _levels(index_closes: DataFrame, index_tickers: Sequence[str]) -> DataFrame:
    return index_closes.filter(col("ticker").isin(*index_tickers)).select(
        col("ticker").alias("index_ticker"), "date", col("close").alias("index_close")
    )
