"""Market-wide and sector-level aggregates.

Bars may be heavily skewed by sector or date, so these jobs use only aggregates that support
map-side partial aggregation. Running totals are computed afterwards, over one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from quotemill.functions.numeric import pct_change
from quotemill.operators.sectors import UNKNOWN, with_sector
from quotemill.operators.series import has_return, unrounded_returns

DEEP_DRAWDOWN_RATIO = 0.8
QUANTILES_PCT = (1, 5, 50, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_market_breadth(metrics: DataFrame) -> DataFrame:
    """Count advancers, decliners, unchanged stocks, 52-week highs and deep drawdowns per date."""
    close = col("close")
    prev_close = col("prev_close")
    high_52w = col("high_52w")
    net_advancers = col("advancers") - col("decliners")
    return (
        metrics.filter(has_return())
        .groupBy("date")
        .agg(
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            count_if(close == prev_close).alias("unchanged"),
            count_if(close == high_52w).alias("at_52w_high"),
            count_if(close < DEEP_DRAWDOWN_RATIO * high_52w).alias("deep_drawdowns"),
        )
        .withColumn(
            "advance_decline_line", F.sum(net_advancers).over(Window.orderBy("date"))
        )
    )


def compute_sector_indices(closes: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute an equal-weighted index (base 100) per sector by compounding mean log returns."""
    cumulative_log_return = F.sum("mean_log_return_pct").over(
        Window.partitionBy("sector").orderBy("date")
    )
    return (
        with_sector(unrounded_returns(closes), sectors)
        .filter(isnotnull("sector"))
        .groupBy("sector", "date")
        .agg(
            count("*").alias("members"), avg("return_pct").alias("mean_log_return_pct")
        )
        .withColumn("index_level", 100 * exp(cumulative_log_return / 100))
    )


def compute_return_quantiles(
    closes: DataFrame, sectors: DataFrame, quantiles_pct: Sequence[int] = QUANTILES_PCT
) -> DataFrame:
    """Compute approximate daily return quantiles per sector, across all its stocks and dates."""
    probabilities = [quantile / 100 for quantile in quantiles_pct]
    quantile_values = percentile_approx("return_pct", probabilities, _QUANTILE_ACCURACY)
    return (
        with_sector(unrounded_returns(closes, pct_change), sectors)
        .fillna(UNKNOWN, "sector")
        .groupBy("sector")
        .agg(count("*").alias("observations"), quantile_values.alias("return_pct"))
        .withColumn("quantile_pct", lit(list(quantiles_pct)))
        .select(
            "sector", "observations", inline(arrays_zip("quantile_pct", "return_pct"))
        )
        .select("sector", "quantile_pct", "observations", "return_pct")
    )
