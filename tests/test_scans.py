"""Test that scans sorting full bar rows cap their partition size, whatever the session config."""

import pytest

from quotemill import catalog
from quotemill.operators import partitions
from tests.measure import traffic
from tests.rows import add_file, write_dataset, history, random_walk

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
FILES = 12
DAYS = 100


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write a synthetic market dataset with one file per stock."""
    market_path = tmp_path_factory.mktemp("market")
    data_dir = write_dataset(
        market_path, raw_benchmark_prices=history("^HOMEX", [7, 8])
    )
    for seed in range(FILES):
        add_file(
            market_path,
            "raw_daily_prices",
            history(f"T{seed}", random_walk(DAYS, seed)),
        )
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "weekday_refresh",
        "stream_rolling_metrics",
    ],
)
def test_scan_partition_limit_bounds_rows_per_task(
    large_spark, market, monkeypatch, name
):
    # Without the partition size limit, these settings would read all files in one task.
    large_spark.conf.set("spark.sql.files.minPartitionNum", "1")
    large_spark.conf.set("spark.sql.files.openCostInBytes", "1m")
    monkeypatch.setattr(partitions, "SORTED_SCAN_BYTES", 2 * 1024**2)

    with traffic(large_spark) as metrics:
        catalog.get_named_queries()[name](large_spark, market).toArrow()

    assert metrics.rows_shuffled >= FILES * DAYS
    assert metrics.rows_shuffled_per_task <= 2 * DAYS


@pytest.mark.parametrize(("usual", "inside"), [("1g", "50331648"), ("16m", "16m")])
def test_max_partition_bytes_is_restored_after_failure(large_spark, usual, inside):
    large_spark.conf.set(MAX_PARTITION_BYTES_KEY, usual)
    with pytest.raises(OSError, match="disk full"), partitions.short_scans(large_spark):
        assert large_spark.conf.get(MAX_PARTITION_BYTES_KEY) == inside
        raise OSError("disk full")
    assert large_spark.conf.get(MAX_PARTITION_BYTES_KEY) == usual
