"""Named queries that run a load on a working copy of the input tables and return its result.

The inputs are never modified, so these also serve as dry runs of the scheduled loads.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.dataset import Dataset, Tables
from quotemill.defaults import RUN_TIME
from quotemill.functions.dates import as_utc
from quotemill.ingest import fetch_plan, responses, seed
from quotemill.layers.benchmarks import BENCHMARKS
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.joins import union_by_name
from quotemill.quality.bar_checks import find_trading_day_gaps
from quotemill.session import checkpoint_dataframe
from quotemill.sources.schemas import FEEDS, INDICES, STOCKS
from quotemill.warehouse import Warehouse


def vendor_fetch_plan(
    spark: SparkSession,
    tables: Tables,
    *,
    run_time: datetime = RUN_TIME,
    calendar_ticker: str = BENCHMARKS["home_index"],
) -> DataFrame:
    """Return the date ranges to request for each tracked stock: new days, gaps and backfill."""
    dataset = Dataset.of(spark, tables)
    bar_keys = checkpoint_dataframe(dataset.closes(gathered=False).select(BAR_KEY))
    gaps = find_trading_day_gaps(bar_keys, dataset.closes(INDICES), calendar_ticker)
    tracked_tickers = dataset.read(STOCKS.tracked_table)
    return fetch_plan.plan_fetch_windows(
        bar_keys, gaps, tracked_tickers, as_utc(run_time).date()
    )


def load_sector_seed(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the company list's CSV lines and return the resulting seed table."""
    dataset, warehouse = _create_working_copy(spark, tables)
    return seed.load_sectors(dataset.read("sector_csv_lines"), warehouse)


def load_json_responses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load daily bars from the second vendor's JSON responses."""
    dataset, warehouse = _create_working_copy(spark, tables)
    return responses.load_responses(dataset.read("vendor_responses"), warehouse)


def _create_working_copy(
    spark: SparkSession, tables: Tables
) -> tuple[Dataset, Warehouse]:
    dataset = Dataset.of(spark, tables)
    return dataset, Warehouse.working_copy(dataset)
