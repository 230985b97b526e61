"""Boundary tests for the data quality checks."""

from datetime import timedelta

from quotemill.operators.actions import get_latest_actions
from quotemill.quality import bar_checks
from quotemill.quality.expectations import Expectations, find_failing_tickers, run_tests
from quotemill.quality.freshness import check_table_freshness
from quotemill.sources.schemas import STOCKS
from tests.rows import (
    action,
    bar,
    make_closes_df,
    collect_column,
    evening,
    make_df,
    history,
    weekday,
)


def test_failures_are_counted_per_expectation_type(spark):
    rows = [("A", 1), ("A", 0), ("A", -1), ("B", None), (None, 1), (None, 1)]
    relations = {"prices": spark.createDataFrame(rows, "ticker string, price int")}
    expectations = {
        "prices": Expectations(
            not_null=("price",), positive=("price",), unique=("ticker",)
        )
    }

    failure_counts_df = run_tests(relations, expectations).select(
        "test_name", "failures"
    )
    failing_tickers_df = find_failing_tickers(relations, expectations).select(
        "test_name", "ticker"
    )

    assert dict(failure_counts_df.collect()) == {
        "not_null": 1,
        "positive": 2,
        "unique": 1,
    }
    assert sorted(failing_tickers_df.collect()) == [
        ("not_null", "B"),
        ("positive", "A"),
        ("unique", "A"),
    ]


def test_freshness_warns_after_three_days_and_errors_after_seven(spark):
    epsilon = timedelta(microseconds=1)
    ages = [
        -epsilon,
        timedelta(3),
        timedelta(3) + epsilon,
        timedelta(7),
        timedelta(7) + epsilon,
    ]
    check_times = [evening(weekday(0)) + age for age in ages]
    result = check_table_freshness(
        {STOCKS: make_df(spark, [bar("A", 0, 1)])}, check_times
    )
    assert collect_column(result, "status", "checked_at") == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_trading_day_gaps_span_weekends_and_holidays_without_counting_them(spark):
    holidays = (5, 9)
    calendar_df = make_closes_df(
        spark, [bar("^X", day, 1) for day in range(15) if day not in holidays]
    )
    closes_df = make_closes_df(
        spark, [*[bar("A", day, 1) for day in (2, 8, 10)], bar("A", 4, 0)]
    )
    assert bar_checks.find_trading_day_gaps(closes_df, calendar_df, "^X").collect() == [
        ("A", weekday(3), weekday(7), 4)
    ]


def test_flat_run_requires_at_least_five_bars(spark):
    runs_df = bar_checks.find_flat_runs(
        make_df(spark, history("A", [1] * 5 + [2] * 4 + [1] * 6))
    )
    assert sorted(runs_df.select("bars", "ongoing").collect()) == [
        (5, False),
        (6, True),
    ]


def test_price_jumps_are_classified_using_splits_and_adjacent_bars(spark):
    closes_df = make_closes_df(spark, history("A", [40, 10, 1000, 10, 15, 60]))
    splits_df = get_latest_actions(
        make_df(spark, [action("A", 1, "split", 4.0)], "vendor_actions")
    )
    causes = collect_column(
        bar_checks.classify_price_jumps(closes_df, splits_df), "cause"
    )
    assert causes == ["split", "spike", "rebound", "unexplained"]
