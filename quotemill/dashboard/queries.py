"""Named dashboard queries over the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.dashboard import charts, overview, rankings
from quotemill.dataset import Dataset, Tables
from quotemill.defaults import CURRENT_YEAR, REBASE_DAY, SELECTED_TICKER
from quotemill.functions.text import as_ticker
from quotemill.operators.rolling import with_rolling_metrics
from quotemill.operators.series import with_returns
from quotemill.sources.schemas import INDICES


def top_movers_by_day(
    spark: SparkSession, tables: Tables, *, places: int = 5
) -> DataFrame:
    """Return the top gainers and losers for each trading day."""
    return rankings.get_top_movers(
        with_returns(Dataset.of(spark, tables).closes()), places
    )


def max_drawdown_ranking(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank all stocks by maximum drawdown from the 52-week high."""
    return rankings.rank_by_drawdown(
        with_rolling_metrics(Dataset.of(spark, tables).closes())
    )


def monthly_volatility_heatmap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the mean 30-day volatility per stock and month."""
    return charts.build_volatility_heatmap(
        with_rolling_metrics(Dataset.of(spark, tables).closes())
    )


def ticker_deep_dive(
    spark: SparkSession, tables: Tables, *, ticker: str = SELECTED_TICKER
) -> DataFrame:
    """Return one stock's daily candles, moving averages and crossovers."""
    dataset = Dataset.of(spark, tables)
    if dataset.daily_mart is None:
        return charts.deep_dive(dataset.bars_of(as_ticker(ticker)))
    return charts.read_mart_for_ticker(dataset.daily_mart, ticker).select(
        "date", *charts.DEEP_DIVE_MEASURES
    )


def weekly_monthly_candles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return weekly and monthly candles for each stock."""
    return charts.resample_candles(Dataset.of(spark, tables).bars())


def volume_range_spikes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the days on which a stock's volume and price range both spiked."""
    return charts.find_activity_spikes(Dataset.of(spark, tables).bars())
