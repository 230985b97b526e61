"""Per-bar anomaly scores for ranking likely vendor errors for review.

Baselines are estimated from the bars using outlier-robust medians and clipped means: each sector's
daily return, each stock's beta to its sector, and the dispersion of its residual returns, daily
range and volume. Returns are first adjusted for reported splits and dividends, so that these are
not flagged as errors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    ln,
    median,
    signum,
    size,
    sqrt,
    struct,
    when,
)

from quotemill.functions.numeric import log_change
from quotemill.operators.actions import holding_value, with_actions
from quotemill.operators.bars import BAR_KEY, get_latest_bars
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.sectors import with_sector
from quotemill.operators.series import lag_bars, lead_bars, unrounded_returns
from quotemill.quality.bar_checks import violated_rules
from quotemill.session import checkpoint_dataframe
from quotemill.sources.schemas import BAR_VALUES

# Scores are in robust standard deviations. Invalid bars get a fixed score above the threshold.
SUSPECT_SCORE = 10.0
IMPOSSIBLE_BAR_SCORE = 25.0

# Real news causes persistent moves and high volume, so these are weighted lower than reversals.
_PERSISTENT_MOVE_WEIGHT = 0.5
_VOLUME_WEIGHT = 0.5

MIN_SECTOR_MEMBERS = 5
RETURN_CAP_PCT = 10.0

# Standard deviation floors for stocks with near-zero variance.
_MIN_MOVE_STDDEV_PCT = 0.5
_MIN_LOG_VOLUME_STDDEV = 0.3

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def compute_anomaly_scores(
    raw_df: DataFrame,
    actions: DataFrame,
    sectors: DataFrame,
    market_closes: DataFrame,
    min_sector_members: int = MIN_SECTOR_MEMBERS,
    return_cap_pct: float = RETURN_CAP_PCT,
) -> DataFrame:
    """Compute each bar's actual and expected return, anomaly ``score`` and its ``evidence``.

    ``market_closes`` holds a single index, used as a fallback when the sector is unknown or has
    fewer than ``min_sector_members`` returns that day. Returns are clipped to ``return_cap_pct``
    in absolute value when computing means and betas.
    """
    bars = checkpoint_dataframe(get_latest_bars(raw_df).select(*BAR_KEY, *BAR_VALUES))
    mean_return = avg(_clip_return(col("return_pct"), return_cap_pct))
    sector_means = broadcast_if_small(
        with_sector(unrounded_returns(bars), sectors)
        .groupBy("sector", "date")
        .agg(when(count("*") >= min_sector_members, mean_return).alias("sector_move"))
    )
    market_returns = unrounded_returns(market_closes)
    market_means = market_returns.groupBy("date").agg(mean_return.alias("market_move"))
    total_return = log_change(holding_value(), lag_bars("close"))
    returns = with_actions(bars, actions).withColumn("return_pct", total_return)
    joined_df = (
        with_sector(returns, sectors)
        .join(sector_means, ["sector", "date"], "left")
        .join(broadcast(market_means), "date", "left")
        .withColumn("peer_move", coalesce("sector_move", "market_move", lit(0.0)))
    )
    candidate_scores = [
        struct(score.alias("score"), lit(evidence).alias("evidence"))
        for evidence, score in _scores_by_evidence().items()
    ]
    return (
        _with_robust_z_scores(joined_df, return_cap_pct)
        .withColumn("strongest", greatest(*candidate_scores))
        .select(
            *BAR_KEY,
            col("close").alias("close_price"),
            "return_pct",
            "expected_return_pct",
            "strongest.*",
            (col("strongest.score") >= SUSPECT_SCORE).alias("is_suspect"),
        )
    )


def _clip_return(return_pct: Column, cap_pct: float) -> Column:
    return signum(return_pct) * least(F.abs(return_pct), lit(cap_pct))


def _with_robust_z_scores(bars: DataFrame, cap_pct: float) -> DataFrame:
    """Add per-ticker robust z-scores: ``move``, ``range`` and ``turnover`` (log volume)."""
    by_ticker = Window.partitionBy("ticker")
    stock_return = col("return_pct")
    peer_return = col("peer_move")
    # One pseudo-observation that matches the peer return shrinks beta toward 1 on short histories.
    sum_products = F.sum(_clip_return(stock_return, cap_pct) * peer_return).over(
        by_ticker
    )
    beta = (sum_products + 1) / (F.sum(peer_return * peer_return).over(by_ticker) + 1)
    # Scale by elapsed time, since returns across multi-week gaps are expected to be larger.
    trading_days = greatest(datediff("date", lag_bars("date")) * 5 / 7 - 2, lit(1.0))
    measures = {
        "move": (stock_return - col("expected_return_pct")) / sqrt(trading_days),
        "range": log_change(col("high"), col("low")),
        "turnover": ln("volume"),
    }
    min_stddevs = {
        "move": _MIN_MOVE_STDDEV_PCT,
        "range": _MIN_MOVE_STDDEV_PCT,
        "turnover": _MIN_LOG_VOLUME_STDDEV,
    }

    def estimate_stddev(name: str) -> Column:
        stddev = median(F.abs(name)).over(by_ticker) * _MAD_TO_STDDEV
        return greatest(stddev, lit(min_stddevs[name]))

    return (
        bars.withColumn(
            "expected_return_pct", when(stock_return.isNotNull(), beta * peer_return)
        )
        .withColumns(measures)
        .withColumns(
            {name: col(name) - median(name).over(by_ticker) for name in measures}
        )
        .withColumns({name: col(name) / estimate_stddev(name) for name in measures})
        .withColumns({"prev_move": lag_bars("move"), "next_move": lead_bars("move")})
    )


def _scores_by_evidence() -> dict[str, Column]:
    """Return the score expression for each evidence type.

    A bad close causes a spike followed by a reversal. Only the first bar should be flagged.
    """
    move = col("move")

    def compute_reversal(adjacent: Column) -> Column:
        return when(move * adjacent < 0, least(F.abs(move), F.abs(adjacent))).otherwise(
            0.0
        )

    net_move = F.abs(move) - compute_reversal(col("prev_move"))
    return {
        "none": lit(0.0),
        "impossible_values": when(size(violated_rules()) > 0, IMPOSSIBLE_BAR_SCORE),
        "move_undone_next_day": least(net_move, compute_reversal(col("next_move"))),
        "lasting_jump": net_move * _PERSISTENT_MOVE_WEIGHT,
        "wide_range": when(col("range") > 0, col("range") * _PERSISTENT_MOVE_WEIGHT),
        "odd_volume": when(col("turnover") != 0, F.abs("turnover") * _VOLUME_WEIGHT),
    }
