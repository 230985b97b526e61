"""Tests for shuffle volume and write behavior of the jobs that store full price bars."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quotemill import catalog
from quotemill.dataset import Dataset
from quotemill.maintenance.bar_tables import BarTable
from quotemill.operators import bars, partitions
from quotemill.operators.series import join_bars
from quotemill.sources.schemas import STOCKS
from tests.compare import assert_same_rows
from tests.measure import traffic
from tests.rows import (
    action,
    bar,
    write_dataset,
    make_df,
    history,
    random_walk,
    vendor_bar,
)

TICKERS = [f"T{number}" for number in range(20)]
DAYS = 435
BARS = len(TICKERS) * DAYS


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write synthetic market data through August 2025, plus corrected and new vendor bars."""
    companies = [
        {"ticker": ticker, "company_name": ticker, "sector": "Energy"}
        for ticker in TICKERS
    ]
    histories = [
        history(ticker, random_walk(DAYS, seed)) for seed, ticker in enumerate(TICKERS)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("market"),
        raw_daily_prices=[row for rows in histories for row in rows]
        + [bar("T0", 0, 1)] * 20,
        raw_benchmark_prices=history("^HOMEX", [7, 8]),
        sectors=companies,
        tracked_stocks=companies,
        vendor_bars=[
            vendor_bar(ticker, day, 99) for ticker in TICKERS for day in (7, DAYS)
        ],
        vendor_actions=[action(ticker, 40, "split", 2.0) for ticker in TICKERS],
    )


@pytest.fixture
def moves_per_bar(large_spark, market):
    """Return a function that runs a query and measures the rows shuffled per bar.

    The session has more shuffle partitions than its tables have buckets.
    """
    large_spark.conf.set("spark.sql.shuffle.partitions", "11")

    def measure_shuffle_ratio(query_name: str) -> float:
        with traffic(large_spark) as metrics:
            catalog.get_named_queries()[query_name](large_spark, market).toArrow()
        return metrics.rows_shuffled / BARS

    return measure_shuffle_ratio


@pytest.mark.parametrize("listed", [1, 1000])
def test_skewed_keys_are_preaggregated_before_repartitioning_by_ticker(
    large_spark, monkeypatch, listed
):
    monkeypatch.setattr(bars, "_FLOOD_ROWS", 150)
    monkeypatch.setattr(bars, "_LISTED_FLOODS", listed)
    rows = [
        bar(ticker, n % 2, n + 1)
        for ticker in ("HOT", " hot", "B", "b ")
        for n in range(100)
    ]
    rows += [
        bar("A", 0, 1, volume=None),
        bar("A", 0, 1, company_name=None),
        bar("A", 0, 1),
    ]
    rows += [bar("A", 1, 0), bar("A", 2, 1), bar("A", 2, 1), bar(None, 0, 1)]
    raw_df = make_df(large_spark, rows).coalesce(2)
    expected = bars.get_latest_bars(raw_df, named=True).toArrow()

    with traffic(large_spark) as metrics:
        actual = bars.get_latest_bars(raw_df, named=True, partitions=3).toArrow()
    raw_df.createOrReplaceTempView("flooded")
    sql_df = large_spark.sql(bars.latest_stock_bars_query("flooded", 3))

    assert metrics.rows_shuffled < 50
    assert_same_rows(actual, expected)
    assert_same_rows(sql_df, expected.drop("versions"))


def test_join_bars_matches_left_join(spark):
    left_df = make_df(spark, history("A", [1, 2, 3], 1) + history("B", [4], 1))
    right_df = make_df(
        spark, [bar("A", 0, 5), bar("A", 2, 6), bar("A", 4, 7), bar("C", 1, 8)]
    )
    right_df = right_df.select(*bars.BAR_KEY, col("close").alias("other"))
    expected_df = left_df.join(right_df, bars.BAR_KEY, "left").select(
        *left_df.columns, "other"
    )
    assert_same_rows(join_bars(left_df, right_df), expected_df)


def test_company_join_does_not_shuffle_prices_a_third_time(moves_per_bar):
    assert moves_per_bar("approx_return_quantiles") < 2.2


def test_incremental_refresh_does_not_shuffle_stored_metrics(moves_per_bar):
    assert moves_per_bar("incremental_metrics_refresh") < 1.3


@pytest.mark.parametrize("quarterly", [False, True])
def test_table_is_bucketed_and_bucket_count_grows_for_large_batch(
    spark, warehouse, monkeypatch, quarterly
):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 1)
    table_args = ("curated", "bars", STOCKS.raw_schema)
    warehouse.keyed(*table_args, bars.BAR_KEY).upsert(
        make_df(spark, history("A", [1, 2, 3])), 0
    )
    batches = [
        history("A", [4]),
        history("A", [5], 1),
        history("B", [6] * 10),
        history("B", [7]),
    ]

    bucket_counts = []
    for version, batch in enumerate(batches, 1):
        table, batch_df = BarTable(warehouse, *table_args, quarterly), make_df(
            spark, batch
        )
        bucket_counts.append(table.make_room(batch_df))
        table.upsert(batch_df, version)

    assert bucket_counts == [8, 8, 13, 13]
    assert [name.endswith("-full") for name in table.folder.names()[1:]] == [
        True,
        False,
    ] * 2
    closes = [row.close for row in table.read().sort(bars.BAR_KEY).collect()]
    assert closes == [4, 5, 3, 7] + [6] * 9


@pytest.mark.parametrize(
    "name",
    [
        "weekday_refresh",
        "stream_rolling_metrics",
        "second_vendor_refresh",
    ],
)
def test_jobs_that_store_metrics_shuffle_each_bar_once(moves_per_bar, name):
    assert moves_per_bar(name) < 1.2


def test_skew_filter_on_raw_ticker_is_pushed_down_to_scan(
    large_spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(bars, "_FLOOD_ROWS", 2)
    large_spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    data_dir = write_dataset(
        tmp_path, raw_daily_prices=history("hot", [1, 2, 3]) + history("A", [1])
    )
    bars.get_latest_bars(Dataset(large_spark, data_dir).raw(), partitions=2).explain()
    assert " EqualTo(ticker,hot)" in capsys.readouterr().out
