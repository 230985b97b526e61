"""Declarative data tests. Failures are reported without stopping other tests or modifying data."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from quotemill.operators.joins import union_by_name


@dataclass(frozen=True)
class Expectations:
    """The columns of a relation that must be non-null, positive or unique."""

    not_null: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


DECLARED_TESTS = {
    "stage_daily_prices": Expectations(
        not_null=(
            *("date", "ticker", "company_name"),
            *("open_price", "high_price", "low_price", "close_price"),
            *("volume", "ingested_at"),
        ),
        positive=("open_price", "close_price"),
    ),
    "daily_returns": Expectations(not_null=("date", "ticker", "daily_return_pct")),
    "rolling_metrics": Expectations(not_null=("date", "ticker")),
    "stock_performance": Expectations(
        not_null=("date", "ticker", "sector", "normalized_price")
    ),
    "risk_return_summary": Expectations(not_null=("ticker",), unique=("ticker",)),
}


def run_tests(
    relations: Mapping[str, DataFrame],
    tests: Mapping[str, Expectations] = DECLARED_TESTS,
) -> DataFrame:
    """Return one row per test with its ``failures`` count and ``status``."""
    status = when(col("failures") == 0, "pass").otherwise("fail")
    return _count_failures(relations, tests, groups=[]).withColumn("status", status)


def find_failing_tickers(
    relations: Mapping[str, DataFrame],
    tests: Mapping[str, Expectations] = DECLARED_TESTS,
) -> DataFrame:
    """Return the ``failures`` count for each failing test and ticker, to help with debugging."""
    return _count_failures(relations, tests, groups=["ticker"]).filter(
        col("failures") > 0
    )


def _count_failures(
    relations: Mapping[str, DataFrame],
    tests: Mapping[str, Expectations],
    groups: list[str],
) -> DataFrame:
    return union_by_name(
        result.select(lit(relation).alias("relation"), *groups, inline("outcomes"))
        for relation, expectations in tests.items()
        for result in _evaluate_expectations(relations[relation], expectations, groups)
    )


def _evaluate_expectations(
    df: DataFrame, expectations: Expectations, groups: list[str]
) -> Iterable[DataFrame]:
    """Yield test results. Row-level tests share one scan; each uniqueness test needs a groupBy."""
    row_tests = [
        _build_result_struct(name, "not_null", isnull(name))
        for name in expectations.not_null
    ]
    row_tests += [
        _build_result_struct(name, "positive", col(name) <= 0)
        for name in expectations.positive
    ]
    if row_tests:
        yield df.groupBy(groups).agg(array(*row_tests).alias("outcomes"))
    for name in expectations.unique:
        value_counts = (
            df.filter(isnotnull(name))
            .groupBy(*groups, col(name).alias("_value"))
            .count()
        )
        unique_test = _build_result_struct(name, "unique", col("count") > 1)
        yield value_counts.groupBy(groups).agg(array(unique_test).alias("outcomes"))


def _build_result_struct(
    column_name: str, test_name: str, failure_condition: Column
) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        lit(test_name).alias("test_name"),
        count_if(failure_condition).alias("failures"),
    )
