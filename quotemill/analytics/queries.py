"""Named queries for return and risk analysis over the input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from quotemill.analytics import (
    backtests,
    growth,
    market,
    portfolios,
    ratios,
    relative,
    risk,
)
from quotemill.dataset import Dataset, Tables
from quotemill.defaults import AS_OF_DAY, CURRENT_YEAR
from quotemill.operators.rates import with_rate
from quotemill.operators.rolling import with_rolling_metrics
from quotemill.sources.schemas import INDICES


def split_adjusted_closes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return closing prices adjusted for subsequent splits."""
    dataset = Dataset.of(spark, tables)
    return growth.compute_adjusted_closes(*dataset.closes_and_actions())


def risk_adjusted_returns(
    spark: SparkSession, tables: Tables, *, missing_rate_pct: float = 0.0
) -> DataFrame:
    """Return each stock's Sharpe, Sortino and Calmar ratios using its currency's risk-free rate."""
    dataset = Dataset.of(spark, tables)
    returns = ratios.compute_holding_returns(*dataset.closes_and_actions())
    returns_with_rate = with_rate(
        returns, "prev_date", dataset.companies(), dataset.read("risk_free_rates")
    )
    return ratios.compute_risk_adjusted_ratios(
        returns_with_rate, coalesce("rate_pct", lit(missing_rate_pct))
    )


def risk_reward_backtest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the monthly total returns of five portfolios, from lowest to highest volatility."""
    dataset = Dataset.of(spark, tables)
    return portfolios.build_volatility_portfolios(*dataset.closes_and_actions())


def total_return_by_ticker(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each stock's total growth, including splits and reinvested dividends."""
    dataset = Dataset.of(spark, tables)
    return growth.compute_total_returns(*dataset.closes_and_actions())


def calendar_period_returns(
    spark: SparkSession, tables: Tables, *, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Return each stock's returns over calendar periods ending on a common as-of date."""
    return growth.compute_calendar_returns(Dataset.of(spark, tables).raw(), as_of)


def drawdown_episodes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each drawdown from a stock's all-time high, with its depth and recovery date."""
    return risk.find_drawdown_episodes(Dataset.of(spark, tables).closes())


def historical_value_at_risk(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each stock's one-day value at risk and expected shortfall."""
    return risk.compute_value_at_risk(Dataset.of(spark, tables).closes())


def value_at_risk_backtest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count each stock's breaches of the value at risk implied by its 30-day volatility."""
    return backtests.compute_var_breaches(Dataset.of(spark, tables).closes())


def ewma_volatility(
    spark: SparkSession, tables: Tables, *, decay: float = risk.EWMA_DECAY
) -> DataFrame:
    """Return exponentially weighted volatility per stock and day."""
    return risk.compute_ewma_volatility(Dataset.of(spark, tables).closes(), decay)


def relative_strength_vs_index(
    spark: SparkSession,
    tables: Tables,
    *,
    index_tickers: Sequence[str] = relative.INDEX_TICKERS
) -> DataFrame:
    """Return each stock's daily relative strength against each benchmark."""
    dataset = Dataset.of(spark, tables)
    return relative.relative_strength(
        dataset.closes(), dataset.closes(INDICES), index_tickers
    )


def beta_to_benchmarks(
    spark: SparkSession,
    tables: Tables,
    *,
    index_tickers: Sequence[str] = relative.INDEX_TICKERS
) -> DataFrame:
    """Return each stock's beta, alpha, correlation and tracking error against each benchmark."""
    dataset = Dataset.of(spark, tables)
    return relative.compute_betas(
        dataset.closes(), dataset.closes(INDICES), index_tickers
    )


def crossover_forward_returns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize forward returns a week, a month and a quarter after golden and death crosses."""
    return backtests.compute_forward_returns(Dataset.of(spark, tables).closes())


def market_breadth(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count advancers, decliners, new highs and deep drawdowns per trading day."""
    return market.compute_market_breadth(
        with_rolling_metrics(Dataset.of(spark, tables).closes())
    )


def sector_daily_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return an equal-weighted daily index for each sector."""
    dataset = Dataset.of(spark, tables)
    return market.compute_sector_indices(dataset.closes(), dataset.companies())


def approx_return_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the approximate tail quantiles and median of each sector's daily returns."""
    dataset = Dataset.of(spark, tables)
    return market.compute_return_quantiles(dataset.closes(), dataset.companies())
