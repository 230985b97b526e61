"""Named queries that run an end-to-end job on a working copy of the input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.dataset import Dataset, Tables
from quotemill.defaults import (
    CURRENT_YEAR,
    RUN_TIME,
    SECOND_VENDOR_RUN_TIME,
    SELECTED_TICKER,
)
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.joins import union_by_name
from quotemill.operators.series import join_bars
from quotemill.plans import extracts, refresh
from quotemill.quality import expectations
from quotemill.sources.schemas import STOCKS
from quotemill.warehouse import DAILY_MART, Warehouse


def weekday_refresh(
    spark: SparkSession, tables: Tables, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the scheduled load, rebuild and data tests, and return the summary mart."""
    dataset = Dataset.of(spark, tables)
    report = refresh.refresh(
        dataset, Warehouse.working_copy(dataset), run_time, dataset.sectors()
    )
    return report.relations["risk_return_summary"]


def second_vendor_refresh(
    spark: SparkSession, tables: Tables, *, run_time: datetime = SECOND_VENDOR_RUN_TIME
) -> DataFrame:
    """Run the daily job on the second vendor's responses and return each bar's load outcome."""
    dataset = Dataset.of(spark, tables)
    warehouse = Warehouse.working_copy(dataset)
    return refresh.refresh_from_responses(
        dataset, warehouse, run_time, dataset.sectors()
    )[0]
