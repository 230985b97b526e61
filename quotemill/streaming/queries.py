"""Named queries that run a streaming job over the input tables and return its final output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotemill.dataset import Dataset, Tables
from quotemill.streaming.alerts import DrawdownAlerts
from quotemill.streaming.benchmark_join import BenchmarkJoin
from quotemill.streaming.boards import QuoteBoard, RiskBoard
from quotemill.streaming.landing import VendorLanding
from quotemill.streaming.metrics import LiveMetrics
from quotemill.streaming.monitors import HourlyLoadMonitor, LoadRuns
from quotemill.warehouse import Warehouse


def stream_land_vendor_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stream the vendor files into a new raw stock table and return it."""
    empty_warehouse = replace(_create_scratch_warehouse(spark, tables), history=None)
    return VendorLanding(empty_warehouse, Dataset.of(spark, tables)).catch_up()


def stream_latest_quote(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest close and daily return for each stock."""
    return QuoteBoard(_create_scratch_warehouse(spark, tables)).catch_up()


def stream_rolling_risk(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest volatility, moving averages and drawdown for each stock."""
    return RiskBoard(_create_scratch_warehouse(spark, tables)).catch_up()


def stream_rolling_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return rolling metrics per stock and day, updated as raw rows arrive in any order."""
    return LiveMetrics(_create_scratch_warehouse(spark, tables)).catch_up()


def stream_drawdown_alerts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return active alerts for drawdowns of more than 20 percent from the 52-week high."""
    return DrawdownAlerts(_create_scratch_warehouse(spark, tables)).catch_up()


def stream_join_benchmark(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each close to the index levels for the same date as both streams arrive."""
    return BenchmarkJoin(_create_scratch_warehouse(spark, tables)).catch_up()


def stream_hourly_load_monitor(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return hourly counts of ingested, rejected and late rows."""
    return HourlyLoadMonitor(_create_scratch_warehouse(spark, tables)).catch_up()


def stream_load_sessions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the start time, end time, row count and date range of each loader run."""
    return LoadRuns(_create_scratch_warehouse(spark, tables)).catch_up()


def _create_scratch_warehouse(spark: SparkSession, tables: Tables) -> Warehouse:
    return Warehouse.working_copy(Dataset.of(spark, tables))
