"""Test the error bounds of approximate queries against exact results."""

import numpy as np
import pytest

from quotemill.analytics.queries import approx_return_quantiles
from quotemill.quality.queries import approx_active_tickers, approx_runaway_tickers
from tests.compare import run_named_sql
from tests.rows import add_file, bar


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write tickers far exceeding sketch capacity, with a few near the reporting thresholds."""
    data_dir = tmp_path_factory.mktemp("crowded")
    row_counts = {"FLOOD": 8000, " flood": 2000, "ABOVE": 310, "BELOW": 145}
    for part in range(3):
        rows = [
            bar(ticker, 0, 1)
            for ticker, count in row_counts.items()
            for _ in range(count)
        ]
        rows += [bar(f"T{i + 9000 * part}", 130 * part, 1) for i in range(20_000)]
        add_file(data_dir, "raw_daily_prices", rows)
    return str(data_dir)


@pytest.mark.parametrize("data", ["odd_dir", "crowded_dir"])
def test_active_tickers_are_counted_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = (
        run_named_sql(data_dir, "stock_rows")
        .query("is_sound")
        .dropna(subset=["ticker", "date"])
    )
    dates = rows.date.astype(str)
    rows_by_period = {
        "all": rows,
        **dict([*rows.groupby(dates.str[:4]), *rows.groupby(dates.str[:7])]),
    }

    result = approx_active_tickers(spark, data_dir).collect()

    assert sorted(result) == [
        (
            period,
            len(period_rows),
            pytest.approx(period_rows.ticker.nunique(), rel=0.05, abs=2),
        )
        for period, period_rows in sorted(rows_by_period.items())
    ]


@pytest.mark.parametrize("data", ["odd_dir", "crowded_dir"])
def test_heavy_hitters_include_frequent_and_exclude_rare_tickers(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = run_named_sql(data_dir, "stock_rows").ticker.value_counts()
    frequencies = counts / counts.sum()

    result = approx_runaway_tickers(spark, data_dir).collect()

    reported_tickers = {row.ticker for row in result}
    assert (
        set(frequencies.index[frequencies >= 0.01])
        <= reported_tickers
        <= set(frequencies.index[frequencies >= 0.005])
    )
    for ticker, approx_rows, total_rows in result:
        assert total_rows == counts.sum()
        assert abs(approx_rows - counts[ticker]) <= 0.005 * total_rows


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_approx_quantiles_are_observed_returns_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    classifications = run_named_sql(data_dir, "classifications")
    returns = run_named_sql(data_dir, "unrounded_returns").merge(
        classifications, how="left", on="ticker"
    )
    returns_by_sector = returns.simple_return.groupby(returns.sector.fillna("Unknown"))

    result = approx_return_quantiles(spark, data_dir).collect()

    assert len(result) == 5 * returns_by_sector.ngroups
    for sector, quantile_pct, observations, value in result:
        sorted_returns = np.sort(returns_by_sector.get_group(sector))
        count_below, count_at_or_below = np.searchsorted(
            sorted_returns, [value - 1e-11, value + 1e-11]
        )
        tolerance = 0.001 * observations + 1
        assert observations == len(sorted_returns) and count_below < count_at_or_below
        assert (
            count_below + 1 - tolerance
            <= observations * quantile_pct / 100
            <= count_at_or_below + tolerance
        )
