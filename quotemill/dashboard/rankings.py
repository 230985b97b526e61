"""Stock rankings by daily move, drawdown and period return."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from quotemill.layers.summary import PERIODS
from quotemill.operators.bars import rename_price_columns
from quotemill.operators.ranking import with_rank
from quotemill.operators.series import has_return, last_by_date
from quotemill.session import checkpoint_dataframe


def get_top_movers(returns: DataFrame, places: int = 5) -> DataFrame:
    """Return each day's top ``places`` gainers and losers, breaking ties by ticker.

    Spark applies the limit within each task before shuffling by date.
    """
    daily_return = col("daily_return_pct")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    return (
        rename_price_columns(returns.filter(daily_return != 0))
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("date", "side", "place", "ticker", "close_price", "daily_return_pct")
    )


def rank_by_drawdown(metrics: DataFrame) -> DataFrame:
    """Rank all stocks by maximum drawdown from the 52-week high, worst first."""
    drawdown = col("drawdown_from_52w_high_pct")
    max_drawdown = F.min(
        struct(drawdown.alias("max_drawdown_pct"), col("date").alias("worst_date"))
    )
    stock_drawdowns = (
        metrics.filter(has_return())
        .groupBy("ticker")
        .agg(
            max_drawdown.alias("lowest"),
            last_by_date(drawdown).alias("current_drawdown_pct"),
        )
        .select("ticker", "lowest.*", "current_drawdown_pct")
    )
    return with_rank(
        checkpoint_dataframe(stock_drawdowns), col("max_drawdown_pct"), "drawdown_rank"
    )


def rank_by_return(summary: DataFrame) -> DataFrame:
    """Rank stocks by descending return for each period, both overall and within their sector."""
    period_columns = [col(f"return_{period}_pct").alias(period) for period in PERIODS]
    returns = checkpoint_dataframe(
        summary.unpivot(["ticker", "sector"], period_columns, "period", "return_pct")
        .dropna(subset="return_pct")
        .select("period", "ticker", "sector", "return_pct")
    )
    sort_key = -col("return_pct")
    ranked_returns = with_rank(returns, sort_key, "overall_rank", ["period"])
    return with_rank(ranked_returns, sort_key, "sector_rank", ["period", "sector"])
