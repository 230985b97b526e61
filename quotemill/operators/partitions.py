"""Partition by ticker, scaling the partition count with the input to bound per-task memory.

By default, Spark sizes tasks by compressed shuffle bytes. Bars compress so well that a single task
receives millions of them, and buffers another copy for every sort and aggregation in its stage.

DataFrames and bucketed tables with the same partition count can be unioned without a shuffle.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import parse_byte_size

ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8

# Sorting full bars takes about ten times their Parquet size in memory.
SORTED_SCAN_BYTES = 48 * 1024**2

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def choose_partition_count(rows: DataFrame) -> int:
    """Return the partition or bucket count to use for ``rows``. Triggers a count action."""
    max_buckets = int(
        rows.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(
        max(math.ceil(rows.count() / ROWS_PER_PARTITION), MIN_PARTITIONS), max_buckets
    )


def repartition_by_ticker(rows: DataFrame, partitions: int | None) -> DataFrame:
    """Repartition by ticker if ``partitions`` is set. No shuffle if the partitioning matches."""
    return rows.repartition(partitions, "ticker") if partitions else rows


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the scan partition size so tasks can sort their bars without spilling.

    The setting is session-wide. An existing lower limit is kept, so these contexts may overlap.
    """
    original_limit = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    if parse_byte_size(original_limit) <= SORTED_SCAN_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, SORTED_SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_limit)
