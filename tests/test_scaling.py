"""Test query plan properties that only become essential at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from quotemill import catalog
from quotemill.dataset import Dataset
from quotemill.operators.bars import get_latest_closes
from tests.compare import assert_same_rows
from tests.measure import traffic
from tests.rows import FIRST_DAY

QUERIES = catalog.get_named_queries()

# Queries that process each stock independently.
PER_STOCK_QUERIES = [
    "crossover_signals",
    "monthly_volatility_heatmap",
    "weekly_monthly_candles",
    "volume_range_spikes",
    "flat_price_runs",
    "drawdown_episodes",
    "ewma_volatility",
    "historical_value_at_risk",
]


@pytest.fixture
def large(large_spark):
    """Return a session with untruncated plans that are final before execution (AQE disabled)."""
    large_spark.conf.set("spark.sql.adaptive.enabled", "false")
    large_spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return large_spark


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_plan


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((.+?), \d+\)", plan))


@pytest.mark.parametrize("name", PER_STOCK_QUERIES)
def test_bars_are_shuffled_once_to_deduplicate_and_once_by_ticker(
    large, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](large, sample_dir))
    assert shuffle_keys(plan) == ["ticker", "ticker, date"]
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Join|SinglePartition", plan)


def test_deep_dive_pushes_down_ticker_filter(large, sample_dir, plan_of):
    plan = plan_of(QUERIES["ticker_deep_dive"](large, sample_dir, ticker=" velq.zq"))
    assert (
        "StringContains(ticker,VELQ)" in plan and "StringContains(ticker,velq)" in plan
    )


def test_reconciliation_pushes_down_quote_date_filter(large, sample_dir, plan_of):
    with traffic(large) as metrics:
        result = QUERIES["vendor_reconciliation"](large, sample_dir)
        result.collect()
    assert "GreaterThanOrEqual(date,2025-08-" in plan_of(result)
    assert metrics.rows_shuffled < Dataset(large, sample_dir).raw().count() / 5


def test_bad_bar_scores_do_not_rescan_raw_table(large, odd_dir, plan_of):
    assert "raw_daily_prices" not in plan_of(QUERIES["bad_bar_scores"](large, odd_dir))


def test_ranking_uses_salted_join_to_distribute_ties(large, odd_dir, plan_of):
    plan = plan_of(QUERIES["max_drawdown_ranking"](large, odd_dir))
    assert re.search(r"SortMergeJoin \[.*_salt\]", plan)


@pytest.mark.parametrize(
    "name",
    [
        "incremental_metrics_refresh",
        "correlation_clusters",
        "sector_suggestions",
        "bad_bar_scores",
        "stream_land_vendor_bars",
        "stream_drawdown_alerts",
    ],
)
def test_results_are_unchanged_without_broadcast(spark, large_spark, odd_dir, name):
    assert_same_rows(QUERIES[name](large_spark, odd_dir), QUERIES[name](spark, odd_dir))


def test_duplicate_bars_are_partially_aggregated_before_shuffle(large):
    num_partitions, num_rows = 8, 90_000
    raw_df = large.range(num_rows, numPartitions=num_partitions).select(
        when(col("id") % 3 == 0, "HOT")
        .otherwise(col("id").cast("string"))
        .alias("ticker"),
        lit(FIRST_DAY).alias("date"),
        timestamp_seconds("id").alias("ingested_at"),
        *[lit(1.0).alias(column) for column in ("open", "high", "low", "close")],
    )
    closes_df = get_latest_closes(raw_df)
    closes_df.collect()

    node = closes_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert (
        node.metrics().apply("shuffleRecordsWritten").value()
        == num_rows * 2 // 3 + num_partitions
    )
