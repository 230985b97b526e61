"""Rolling volatility, moving averages, trailing highs and moving average crossovers.

Spark re-aggregates a sliding window frame for every row, so six frames of 30 to 252 bars would scan
hundreds of rows per bar. This module uses pane-based aggregation instead: only one short frame (the
pane) slides, and longer windows combine the panes that ended 30, 60, ... bars earlier. Unlike with
cumulative sums, each value depends only on its own window, so an outlier price can't degrade the
precision of later values.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quotemill.functions.numeric import (
    TICKS_PER_UNIT,
    TRADING_DAYS_PER_YEAR,
    pct_change_sql,
    round_half_up_sql,
)
from quotemill.operators.series import (
    BY_DATE_SQL,
    RETURN_STEPS,
    Step,
    lag_bars,
    with_steps,
)


@dataclass(frozen=True)
class RollingWindows:
    """Window lengths in bars.

    By default, a partial window uses the available bars. With ``full_only`` it returns null
    instead, which also removes the false crossover on the day the two moving averages first
    diverge.
    """

    volatility: tuple[int, ...] = (30, 60, 90)
    average: tuple[int, ...] = (30, 90)
    high: int = 252
    full_only: bool = False

    def __post_init__(self) -> None:
        if min(*self.volatility, *self.average, self.high) < 1:
            raise ValueError("A window must be at least one bar long.")

    @property
    def pane(self) -> int:
        return math.gcd(*self.volatility, *self.average)

    @property
    def longest(self) -> int:
        return max(*self.volatility, *self.average, self.high)


STANDARD_WINDOWS = RollingWindows()


def with_rolling_metrics(
    bars: DataFrame, windows: RollingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Add returns, ``volatility_<n>d``, ``sma_<n>d``, ``high_52w`` and the drawdown from it.

    Windows include only bars that have a return, so a ticker's first bar is excluded and has null
    metrics. Metrics that the caller doesn't select are pruned from the plan.
    """
    steps = rolling_steps(windows)
    temp_columns = [name for step in steps for name in step if name.startswith("_")]
    return with_steps(bars, steps).drop(*temp_columns)


def rolling_steps(windows: RollingWindows = STANDARD_WINDOWS) -> list[Step]:
    """Return the steps that compute returns, pane aggregates, window totals and rolling metrics."""
    close = "if(bar_no > 1, close, NULL)"
    ticks = f"rint(log_return_pct * {TICKS_PER_UNIT}D)"
    pane_aggregates = {
        "_ticks": _rolling_sql(f"sum({ticks})", windows.pane),
        "_squares": _rolling_sql(f"sum({ticks} * {ticks})", windows.pane),
        "_closes": _rolling_sql(f"sum({close})", windows.pane),
        "_high": _rolling_sql(f"max({close})", min(windows.pane, windows.high)),
    }
    sum_specs = [
        (name, n) for n in windows.volatility for name in ("_ticks", "_squares")
    ]
    sum_specs += [("_closes", n) for n in windows.average]
    totals = {
        f"{name}_{n}": _sum_panes_sql(name, n, windows.pane) for name, n in sum_specs
    }
    metrics = {
        **{f"volatility_{n}d": _volatility_sql(n, windows) for n in windows.volatility},
        **{f"sma_{n}d": _moving_average_sql(n, windows) for n in windows.average},
        "drawdown_from_52w_high_pct": round_half_up_sql(
            pct_change_sql("close", "high_52w")
        ),
    }
    return [
        *RETURN_STEPS,
        pane_aggregates,
        {**totals, "high_52w": _max_panes_sql(windows)},
        metrics,
    ]


def with_crossovers(
    metrics: DataFrame, fast: str = "sma_30d", slow: str = "sma_90d"
) -> DataFrame:
    """Add ``signal`` and its two 0/1 flags, ``golden_cross`` and ``death_cross``.

    The signal is 'golden' on the bar where the fast average crosses above the slow one, 'death' on
    the bar where it crosses below, and null otherwise.
    """
    spread = col("_gap")
    prev_spread = col("_previous_gap")
    is_golden_cross = (spread > 0) & (prev_spread <= 0)
    is_death_cross = (spread < 0) & (prev_spread >= 0)
    return (
        metrics.withColumn("_gap", col(fast) - col(slow))
        .withColumn("_previous_gap", lag_bars("_gap"))
        .withColumns(
            {
                "signal": when(is_golden_cross, "golden").when(is_death_cross, "death"),
                "golden_cross": when(is_golden_cross, 1).otherwise(0),
                "death_cross": when(is_death_cross, 1).otherwise(0),
            }
        )
        .drop("_gap", "_previous_gap")
    )


def _rolling_sql(aggregate: str, length: int) -> str:
    return f"{aggregate} OVER ({BY_DATE_SQL} ROWS {length - 1} PRECEDING)"


def _lag_sql(column: str, offset: int) -> str:
    return f"lag({column}, {offset}) OVER ({BY_DATE_SQL})"


def _sum_panes_sql(pane_sum: str, length: int, pane_length: int) -> str:
    offsets = range(pane_length, length, pane_length)
    return " + ".join(
        [pane_sum, *(f"coalesce({_lag_sql(pane_sum, n)}, 0D)" for n in offsets)]
    )


def _max_panes_sql(windows: RollingWindows) -> str:
    """Build SQL for the trailing high. The oldest pane may overlap, which doesn't affect a max."""
    max_offset = max(windows.high - windows.pane, 0)
    offsets = [*range(windows.pane, max_offset, windows.pane), max_offset]
    pane_highs = ", ".join(
        ["_high", *(_lag_sql("_high", offset) for offset in offsets)]
    )
    return f"if({_window_count_sql(windows.high, windows)} > 0, greatest({pane_highs}), NULL)"


def _window_count_sql(length: int, windows: RollingWindows) -> str:
    if windows.full_only:
        return f"if(bar_no > {length}, {length}D, NULL)"
    return f"least(bar_no - 1D, {length}D)"


def _moving_average_sql(length: int, windows: RollingWindows) -> str:
    return round_half_up_sql(
        f"try_divide(_closes_{length}, {_window_count_sql(length, windows)})"
    )


def _volatility_sql(length: int, windows: RollingWindows) -> str:
    """Build SQL for annualized volatility.

    The sums are integer-valued, so the one-pass variance loses no precision to cancellation.
    """
    count = _window_count_sql(length, windows)
    numerator = f"abs({count} * _squares_{length} - _ticks_{length} * _ticks_{length})"
    stddev = (
        f"sqrt(try_divide({numerator}, {count} * ({count} - 1))) / {TICKS_PER_UNIT}D"
    )
    return round_half_up_sql(f"{stddev} * sqrt({TRADING_DAYS_PER_YEAR})")
