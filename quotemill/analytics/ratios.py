"""Risk-adjusted return ratios, which the summary mart only approximates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    product,
    sqrt,
    stddev_samp,
    try_divide,
)

from quotemill.functions.numeric import (
    TRADING_DAYS_PER_YEAR,
    annualize_volatility,
    compound_annual_growth,
    log_change,
    pct_change,
)
from quotemill.operators.actions import holding_value, with_actions
from quotemill.operators.series import (
    expanding_window,
    lag_bars,
    first_by_date,
    last_by_date,
)


def compute_holding_returns(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each bar's log return since ``prev_date``, the holder's ``wealth`` and its running
    ``peak``, accounting for splits and reinvested dividends."""
    shares_held = product(holding_value() / col("close")).over(expanding_window())
    return (
        with_actions(closes, actions)
        .withColumn("prev_date", lag_bars("date"))
        .withColumn("return_pct", log_change(holding_value(), lag_bars("close")))
        .withColumn("wealth", shares_held * col("close"))
        .withColumn("peak", F.max("wealth").over(expanding_window()))
    )


def compute_risk_adjusted_ratios(
    returns: DataFrame, risk_free_pct: Column
) -> DataFrame:
    """Compute the Sharpe, Sortino and Calmar ratios of each stock with at least one return.

    ``returns`` is the output of ``compute_holding_returns``. Sharpe and Sortino divide the
    annualized log return in excess of the mean risk-free rate by the volatility and by the downside
    deviation below that rate, respectively. Log returns cancel out when a bad tick reverts. Calmar
    divides CAGR by the maximum drawdown, so it is negative for every stock that lost money.
    ``observations`` is the sample size, which indicates how reliable a row is.
    """
    excess_return = col("return_pct") - risk_free_pct / TRADING_DAYS_PER_YEAR
    shortfall = (excess_return - F.abs(excess_return)) / 2
    days = datediff("date", "prev_date")
    cagr = compound_annual_growth(
        last_by_date("wealth"), first_by_date("wealth"), F.sum(days)
    )
    annual_excess_return = col("annual_return_pct") - col("risk_free_pct")
    return (
        returns.groupBy("ticker")
        .agg(
            count("return_pct").alias("observations"),
            (avg("return_pct") * TRADING_DAYS_PER_YEAR).alias("annual_return_pct"),
            cagr.alias("cagr_pct"),
            (F.sum(risk_free_pct * days) / F.sum(days)).alias("risk_free_pct"),
            annualize_volatility(stddev_samp("return_pct")).alias("volatility_pct"),
            annualize_volatility(sqrt(avg(shortfall * shortfall))).alias(
                "downside_volatility_pct"
            ),
            F.min(pct_change(col("wealth"), col("peak"))).alias("max_drawdown_pct"),
        )
        .filter(col("observations") > 0)
        .withColumns(
            {
                "sharpe_ratio": try_divide(annual_excess_return, "volatility_pct"),
                "sortino_ratio": try_divide(
                    annual_excess_return, "downside_volatility_pct"
                ),
                "calmar_ratio": try_divide("cagr_pct", F.abs("max_drawdown_pct")),
            }
        )
    )
