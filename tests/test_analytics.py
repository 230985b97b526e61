import numpy as np
import pytest
from pyspark.sql.functions import lit

from quotemill.analytics import backtests, queries, ratios
from quotemill.operators.actions import get_latest_actions
from tests.rows import action, make_closes_df, make_df, history, prices_from_log_returns


def test_ratios_adjust_for_splits_dividends_and_risk_free_rate(spark):
    rows = history("PAYS", [100] * 30 + [50] * 30 + [40] * 30) + history(
        "MOVES", [10, 11] * 40
    )
    action_rows = [
        action("PAYS", 30, "split", 2.0),
        action("PAYS", 60, "dividend", 10.0),
    ]
    actions_df = get_latest_actions(make_df(spark, action_rows, "vendor_actions"))

    result = ratios.compute_risk_adjusted_ratios(
        ratios.compute_holding_returns(make_closes_df(spark, rows), actions_df), lit(3)
    )

    moves, pays = result.sort("ticker").collect()
    assert (pays.annual_return_pct, pays.max_drawdown_pct, pays.sharpe_ratio) == (
        0,
        0,
        None,
    )
    assert moves.sharpe_ratio == pytest.approx(
        (moves.annual_return_pct - 3) / moves.volatility_pct
    )
    assert moves.max_drawdown_pct == pytest.approx(-100 / 11)


def test_calmar_is_negative_for_losses_and_reverted_spike_adds_no_return(spark):
    falling_closes = np.linspace(100, 95, 262).tolist()
    rows = history("FALLS", falling_closes) + history(
        "TICK", [*falling_closes[:99], 9800, *falling_closes[100:]]
    )
    rows += history("RISES", [100, 90, *np.linspace(100, 120, 260)]) + history(
        "YOUNG", [10, 9]
    )
    actions_df = get_latest_actions(make_df(spark, [], "vendor_actions"))

    result = ratios.compute_risk_adjusted_ratios(
        ratios.compute_holding_returns(make_closes_df(spark, rows), actions_df), lit(0)
    )

    # The 262 weekdays span 365 days.
    falls, rises, tick, young = result.sort("ticker").collect()
    assert (falls.cagr_pct, falls.calmar_ratio) == pytest.approx((-5, -1))
    assert (rises.cagr_pct, rises.calmar_ratio) == pytest.approx((20, 2))
    assert tick.annual_return_pct == pytest.approx(falls.annual_return_pct)
    assert max(tick.sharpe_ratio, tick.sortino_ratio, tick.calmar_ratio) < 0
    assert (young.observations, young.sharpe_ratio) == (1, None)


def test_var_backtest_detects_understated_and_overstated_risk(spark):
    normal_returns = np.random.default_rng(0).normal(0, 1, 600)
    crash_returns = np.where(np.arange(600) % 10 == 0, -9, 1 + normal_returns / 10)
    returns_by_ticker = {
        "NORMAL": normal_returns,
        "CRASHES": crash_returns,
        "NEVER_FALLS": abs(normal_returns),
    }
    rows = [
        row
        for ticker, returns in returns_by_ticker.items()
        for row in history(ticker, prices_from_log_returns(returns))
    ]

    result = backtests.compute_var_breaches(make_closes_df(spark, rows), levels=[95])

    assert dict(result.select("ticker", "verdict").collect()) == {
        "NORMAL": "adequate",
        "CRASHES": "risk_understated",
        "NEVER_FALLS": "risk_overstated",
    }
