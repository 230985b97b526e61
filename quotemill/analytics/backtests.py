"""Backtests of the daily mart's crossover signals and volatility estimates."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    ln,
    struct,
    when,
)

from quotemill.analytics.risk import CONFIDENCE_LEVELS
from quotemill.functions.numeric import annualize_volatility, pct_change
from quotemill.operators.ranking import medians
from quotemill.operators.rolling import (
    RollingWindows,
    with_crossovers,
    with_rolling_metrics,
)
from quotemill.operators.series import lag_bars, lead_bars
from quotemill.session import checkpoint_dataframe

# A week, a month and a quarter, in bars.
HORIZONS = (5, 21, 63)

_STANDARD_NORMAL = NormalDist()

# Critical value of the likelihood ratio test at 5% significance (one degree of freedom).
_CHI2_CRITICAL_VALUE = _STANDARD_NORMAL.inv_cdf(0.975) ** 2


def compute_forward_returns(
    closes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Summarize forward returns by crossover signal and horizon, using full windows only."""
    group_cols = ["signal", "horizon"]
    crossovers = with_crossovers(
        with_rolling_metrics(closes, RollingWindows(full_only=True))
    )
    forward_closes = [
        struct(
            lit(horizon).alias("horizon"),
            lead_bars("close", horizon).alias("later_close"),
        )
        for horizon in horizons
    ]
    forward_returns = checkpoint_dataframe(
        crossovers.select("signal", "close", array(*forward_closes).alias("ahead"))
        .dropna(subset="signal")
        .select("signal", "close", inline("ahead"))
        .select(
            *group_cols,
            pct_change(col("later_close"), col("close")).alias("return_pct")
        )
        .dropna(subset="return_pct")
    )
    stats = forward_returns.groupBy(group_cols).agg(
        count("*").alias("signals"),
        avg("return_pct").alias("mean_return_pct"),
        avg((col("return_pct") > 0).cast("double")).alias("share_positive"),
    )
    return stats.join(
        medians(forward_returns, ["return_pct"], group_cols), group_cols
    ).select(
        *group_cols, "signals", "mean_return_pct", "median_return_pct", "share_positive"
    )


def compute_var_breaches(
    closes: DataFrame, levels: Sequence[int] = CONFIDENCE_LEVELS
) -> DataFrame:
    """Backtest the one-day value at risk (VaR) implied by each stock's 30-day volatility.

    A day is a breach if its loss exceeds the normal VaR estimated from the previous bar's full
    window. The ``verdict`` comes from Kupiec's proportion-of-failures test (1995).
    """
    metrics = with_rolling_metrics(closes, RollingWindows(full_only=True))
    annualized_loss = annualize_volatility(-col("log_return_pct"))
    breach_counts = [
        struct(
            lit(level).alias("confidence_pct"),
            count("*").alias("days"),
            count_if(
                annualized_loss > _STANDARD_NORMAL.inv_cdf(level / 100) * col("known")
            ).alias("breaches"),
        )
        for level in levels
    ]
    days, breaches, expected = map(col, ("days", "breaches", "expected_breaches"))
    likelihood_ratio = 2 * (
        _log_likelihood_ratio_term(breaches, expected)
        + _log_likelihood_ratio_term(days - breaches, days - expected)
    )
    verdict = (
        when(col("likelihood_ratio") <= _CHI2_CRITICAL_VALUE, "adequate")
        .when(breaches > expected, "risk_understated")
        .otherwise("risk_overstated")
    )
    return (
        metrics.withColumn("known", lag_bars("volatility_30d"))
        .dropna(subset="known")
        .groupBy("ticker")
        .agg(array(*breach_counts).alias("counts"))
        .select("ticker", inline("counts"))
        .withColumn("expected_breaches", days * (100 - col("confidence_pct")) / 100)
        .withColumn("likelihood_ratio", likelihood_ratio)
        .withColumn("verdict", verdict)
    )


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * ln(observed / expected)).otherwise(0.0)
