"""Named queries that run data quality checks on the input tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.dataset import Dataset, Tables
from quotemill.defaults import FRESHNESS_CHECKS
from quotemill.layers.benchmarks import BENCHMARKS
from quotemill.quality import (
    bar_checks,
    coverage,
    freshness,
    raw_audits,
    sketches,
    vendor_audits,
)
from quotemill.sources.schemas import INDICES
from quotemill.warehouse import Warehouse


def source_freshness(
    spark: SparkSession,
    tables: Tables,
    *,
    checks: Sequence[datetime] = FRESHNESS_CHECKS
) -> DataFrame:
    """Check the age of each raw table's latest row: warn after three days, error after seven."""
    return freshness.check_table_freshness(
        Dataset.of(spark, tables).raw_tables(), checks
    )


def stale_tickers(
    spark: SparkSession, tables: Tables, *, checked_at: datetime = FRESHNESS_CHECKS[0]
) -> DataFrame:
    """Return the freshness status of each tracked stock."""
    dataset = Dataset.of(spark, tables)
    return freshness.check_ticker_freshness(
        dataset.raw(), dataset.read("tracked_stocks"), checked_at
    )


def rejected_price_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Quarantine the raw rows that staging drops, each with its rejection reason."""
    return raw_audits.quarantine_rejected_rows(
        Warehouse.working_copy(Dataset.of(spark, tables))
    )


def duplicate_bar_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find duplicate (ticker, date) keys in each raw table."""
    raw = Dataset.of(spark, tables).raw_tables()
    return raw_audits.audit_tables(raw_audits.repeated_keys, raw)


def load_audit_by_day(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the total, new, duplicate and late-arriving rows loaded each day."""
    raw = Dataset.of(spark, tables).raw_tables()
    return raw_audits.audit_tables(lambda df, _: raw_audits.count_daily_loads(df), raw)


def missing_trading_days(
    spark: SparkSession,
    tables: Tables,
    *,
    calendar_ticker: str = BENCHMARKS["home_index"]
) -> DataFrame:
    """Find ranges of trading days on which a stock has no valid bar."""
    dataset = Dataset.of(spark, tables)
    return bar_checks.find_trading_day_gaps(
        dataset.closes(), dataset.closes(INDICES), calendar_ticker
    )


def ohlc_consistency_violations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find bars with inconsistent values, such as a high below the low."""
    return bar_checks.find_bar_violations(
        Dataset.of(spark, tables).bars(gathered=False)
    )


def flat_price_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find trading halts and stale quotes: five or more consecutive bars with the same close."""
    return bar_checks.find_flat_runs(Dataset.of(spark, tables).bars())


def price_jump_causes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Classify extreme one-day price jumps, distinguishing splits from bad ticks."""
    dataset = Dataset.of(spark, tables)
    return bar_checks.classify_price_jumps(*dataset.closes_and_actions())


def sector_seed_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find tickers whose sector seed entry is missing, duplicated, incomplete or has no prices."""
    dataset = Dataset.of(spark, tables)
    return coverage.find_seed_issues(dataset.raw(), dataset.sectors())


def vendor_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile the second vendor's closes with the stored closes for each stock."""
    dataset = Dataset.of(spark, tables)
    vendor_bars, stored_closes = vendor_audits.get_reconciliation_inputs(
        dataset.read("vendor_responses"), dataset.raw()
    )
    return vendor_audits.reconcile_closes(vendor_bars, stored_closes)


def fetch_retry_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize the outcome of the attempts to fetch each stock from the second vendor."""
    return vendor_audits.summarize_fetch_outcomes(
        Dataset.of(spark, tables).read("vendor_responses")
    )


def approx_active_tickers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of stocks with prices per month, per year and overall."""
    return sketches.estimate_active_tickers(Dataset.of(spark, tables).raw())


def approx_runaway_tickers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find tickers that are overrepresented in the raw table due to polling or reloads."""
    return sketches.find_heavy_hitter_tickers(Dataset.of(spark, tables).raw())
