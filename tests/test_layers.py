"""Small test cases that can be verified by hand, focusing on non-obvious conventions."""

import math
import statistics

import pytest
from quotemill.layers.benchmarks import compute_benchmark_levels
from quotemill.operators.bars import get_latest_bars
from quotemill.operators.rolling import (
    RollingWindows,
    with_crossovers,
    with_rolling_metrics,
)
from quotemill.operators.series import has_return
from quotemill.sources.schemas import INDICES
from tests.rows import (
    bar,
    make_closes_df,
    collect_column,
    evening,
    make_df,
    history,
    random_walk,
    weekday,
)


def test_deduplication_keeps_latest_valid_bar_per_day(spark):
    rows = [
        bar("A", 0, 30),
        bar(" a", 0, 20, ingested_at=evening(weekday(1))),
        bar("A", 0, 10, ingested_at=evening(weekday(1))),
        bar("A", 0, 40, ingested_at=evening(weekday(2)), open=None),
    ]
    (latest_bar,) = get_latest_bars(make_df(spark, rows)).collect()
    assert (latest_bar.ticker, latest_bar.close, latest_bar.versions) == ("A", 20, 3)


@pytest.mark.parametrize(
    "windows",
    [
        RollingWindows(),
        RollingWindows(volatility=(4, 10), average=(6,), high=7),
        RollingWindows(volatility=(20,), average=(20, 40), high=5, full_only=True),
    ],
)
def test_pane_based_windows_match_direct_computation(spark, windows):
    closes = random_walk(300, seed=1)
    closes[10] *= 100
    metrics_df = with_rolling_metrics(
        make_closes_df(spark, history("A", closes)), windows
    )
    rows = metrics_df.filter(has_return()).sort("date").collect()

    def compute_expected(statistic, column, end, window_size, min_periods=1):
        values = [row[column] for row in rows[max(end - window_size, 0) : end]]
        has_enough_rows = len(values) >= (
            window_size if windows.full_only else min_periods
        )
        return (
            pytest.approx(statistic(values), abs=0.0000501) if has_enough_rows else None
        )

    def compute_volatility(returns):
        return statistics.stdev(returns) * math.sqrt(252)

    for end, row in enumerate(rows, 1):
        assert row.high_52w == compute_expected(max, "close", end, windows.high)
        for n in windows.average:
            assert row[f"sma_{n}d"] == compute_expected(
                statistics.fmean, "close", end, n
            )
        for n in windows.volatility:
            assert row[f"volatility_{n}d"] == compute_expected(
                compute_volatility, "log_return_pct", end, n, 2
            )


def test_partial_window_averages_signal_crossover_on_first_divergence_unless_full_only(
    spark,
):
    rising_df = make_closes_df(spark, history("A", range(1, 101)))

    def collect_signals(windows):
        crossovers_df = with_crossovers(with_rolling_metrics(rising_df, windows))
        return crossovers_df.select("bar_no", "signal").dropna().collect()

    assert collect_signals(RollingWindows()) == [(32, "golden")]
    assert collect_signals(RollingWindows(full_only=True)) == []


def test_benchmark_missing_first_date_is_not_rebased(spark):
    rows = [bar("^A", 0, 50), bar("^A", 2, 60), *history("^B", [7, 8], first_day=1)]
    levels_df = compute_benchmark_levels(
        make_df(spark, rows, INDICES.raw_table), {"a": "^A", "b": "^B"}
    )
    assert collect_column(levels_df, "a_normalized") == [100, None, 120]
    assert collect_column(levels_df, "b_close") == [None, 7, 8]
    assert collect_column(levels_df, "b_normalized") == [None, None, None]
