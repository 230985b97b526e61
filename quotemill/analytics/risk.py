"""Per-stock risk metrics: peak-to-trough drawdowns, tail losses and EWMA volatility."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    last,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from quotemill.functions.numeric import annualize_volatility, pct_change
from quotemill.operators.series import (
    expanding_window,
    ticker_window,
    lag_bars,
    lead_bars,
    last_by_date,
    unrounded_returns,
)

CONFIDENCE_LEVELS = (95, 99)
EWMA_DECAY = 0.94

# Cap the weights within a block of the weighted sum at e**500, well below double overflow.
_MAX_LOG_WEIGHT = 500


def find_drawdown_episodes(closes: DataFrame) -> DataFrame:
    """Find each period a stock spent below its all-time high, with peak, trough and recovery."""
    running_peak = F.max(struct("close", "date")).over(expanding_window())
    return (
        closes.withColumns({"peak": running_peak, "next_date": lead_bars("date")})
        .filter(col("close") < col("peak.close"))
        .groupBy("ticker", col("peak.date").alias("peak_date"))
        .agg(
            F.min(struct("close", "date"))["date"].alias("trough_date"),
            last_by_date("next_date").alias("recovery_date"),
            count("*").alias("bars"),
            pct_change(F.min("close"), F.max("peak.close")).alias("depth_pct"),
        )
    )


def compute_value_at_risk(
    closes: DataFrame, levels: Sequence[int] = CONFIDENCE_LEVELS
) -> DataFrame:
    """Compute each stock's one-day historical value at risk (VaR) and expected shortfall."""
    sorted_losses = sort_array(collect_list(0.0 - col("return_pct")), asc=False)
    returns_by_ticker = unrounded_returns(closes, pct_change).groupBy("ticker")
    tail_days = ceil(col("observations") * (100 - col("confidence_pct")) / 100)
    value_at_risk = col("value_at_risk_pct")
    # Sum the excess over VaR so that rounding error can't push expected shortfall below VaR.
    excess_loss = aggregate(
        "tail", lit(0.0), lambda acc, loss: acc + (loss - value_at_risk)
    )
    return (
        returns_by_ticker.agg(
            count("*").alias("observations"), sorted_losses.alias("losses")
        )
        .withColumn("confidence_pct", explode(lit(list(levels))))
        .withColumn("tail_days", tail_days)
        .withColumn("tail", F.slice("losses", 1, col("tail_days").cast("int")))
        .withColumn("value_at_risk_pct", array_min("tail"))
        .select(
            *(
                "ticker",
                "confidence_pct",
                "observations",
                "tail_days",
                "value_at_risk_pct",
            ),
            (value_at_risk + excess_loss / col("tail_days")).alias(
                "expected_shortfall_pct"
            ),
        )
    )


def compute_ewma_volatility(closes: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute volatility per bar from ``variance = decay * previous + (1 - decay) * return**2``.

    Unrolled, the recurrence is a running sum of terms weighted by ``decay**-step`` and rescaled by
    ``decay**step``. These weights would overflow over decades of history, so the sum is computed in
    blocks, carrying each block's final variance forward. Only the two preceding blocks are needed,
    since older contributions underflow a double.
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie between 0 and 1.")
    block_length = max(1, int(_MAX_LOG_WEIGHT / -math.log(decay)))
    row_index, step, decay_factor, block_variance = map(
        col, ("index", "step", "faded", "own_variance")
    )
    term = (
        when(row_index == 0, 1.0).otherwise(1 - decay)
        * col("return_pct")
        * col("return_pct")
    )
    block_window = (
        Window.partitionBy("ticker", row_index - step)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    block_variance_lag1 = last(
        when(step == block_length, block_variance), ignorenulls=True
    ).over(preceding_window)
    block_variance_lag2 = coalesce(lag_bars("one_back", block_length), lit(0.0))
    carried_variance = col("one_back") + block_variance_lag2 * decay**block_length
    volatility = annualize_volatility(
        sqrt(block_variance + carried_variance * decay_factor)
    )
    return (
        unrounded_returns(closes)
        .withColumn("index", row_number().over(ticker_window()) - 1)
        .withColumn("step", row_index % block_length + 1)
        .withColumn("faded", exp(step * math.log(decay)))
        .withColumn(
            "own_variance", F.sum(term / decay_factor).over(block_window) * decay_factor
        )
        .withColumn("one_back", coalesce(block_variance_lag1, lit(0.0)))
        .select("ticker", "date", volatility.alias("ewma_volatility"))
    )
