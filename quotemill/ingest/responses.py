"""Load daily bars from the second vendor's stored responses."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from quotemill.functions.dates import as_utc
from quotemill.functions.text import clean_ticker, first_matching_label
from quotemill.ingest.daily import append_load
from quotemill.operators.bars import BAR_KEY, deduplicate_by_key, has_valid_prices
from quotemill.quality.vendor_audits import get_reconciliation_inputs, reconcile_closes
from quotemill.session import checkpoint_dataframe
from quotemill.sources.schemas import BAR_VALUES, STOCKS
from quotemill.sources.vendor_json import parse_responses, explode_vendor_bars
from quotemill.warehouse import Warehouse


def get_latest_quoted_bars(vendor_bars: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and date, even if an earlier version is more complete."""
    precedence = ("requested_at", "response_id", "place", *BAR_VALUES)
    latest_bars = deduplicate_by_key(vendor_bars, BAR_KEY, precedence)
    return latest_bars.select(*BAR_KEY, *BAR_VALUES, "response_id")


def load_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the second vendor's bars table and quarantine unusable responses with a reason."""
    _quarantine_unusable(responses, warehouse)
    bars = get_latest_quoted_bars(explode_vendor_bars(responses))
    return warehouse.publish_table("staging", "second_vendor_bars", bars)


def append_responses(
    responses: DataFrame,
    tracked_tickers: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Append the second vendor's new bars to the raw table and return each bar's ``outcome``.

    The outcome is 'untracked', 'rejected' (future date or invalid prices), 'stored' (already
    present), 'held' (most of the stock's closes differ from the stored ones) or otherwise
    'appended'. Bars that are neither stored nor appended are quarantined. The append is
    idempotent: a rerun reports previously appended bars as 'stored'.
    """
    raw_table = warehouse.raw(STOCKS)
    load_name = f"responses-{len(raw_table.folder.names()):06d}"
    _quarantine_unusable(responses, warehouse)
    classified_bars = _classify_bars(
        responses, tracked_tickers, raw_table.read(), as_utc(run_time).date()
    )
    outcomes = warehouse.snapshot("audit", "second_vendor_outcomes").replace(
        classified_bars
    )
    quarantined_bars = outcomes.filter(~col("outcome").isin("stored", "appended"))
    quarantine = warehouse.snapshot("quarantine", "second_vendor_bars")
    quarantine.replace(quarantined_bars.withColumnRenamed("outcome", "reason"))
    append_load(
        raw_table, outcomes.filter(col("outcome") == "appended"), run_time, load_name
    )
    return outcomes.drop(STOCKS.name_column)


def _quarantine_unusable(responses: DataFrame, warehouse: Warehouse) -> None:
    unusable_responses = parse_responses(responses).dropna(subset="reason").drop("bars")
    warehouse.snapshot("quarantine", "vendor_responses").replace(unusable_responses)


def _classify_bars(
    responses: DataFrame,
    tracked_tickers: DataFrame,
    raw_bars: DataFrame,
    run_date: date,
) -> DataFrame:
    """Assign a load outcome to each vendor bar.

    Each join input has one row per ticker or per bar, so the number of dates bounds the rows per
    join key.
    """
    vendor_bars, stored_closes = get_reconciliation_inputs(responses, raw_bars)
    stored_closes = checkpoint_dataframe(stored_closes)
    ticker_key = col("ticker").alias("clean")
    true_literal = lit(True)
    is_mostly_mismatched = 2 * col("mismatches") > col("compared_days")
    mismatch_flags = reconcile_closes(vendor_bars, stored_closes).select(
        ticker_key, is_mostly_mismatched.alias("disagrees")
    )
    outcome = first_matching_label(
        {
            "untracked": isnull("is_tracked"),
            "rejected": (col("date") > run_date)
            | ~has_valid_prices().eqNullSafe(true_literal),
            "stored": col("is_stored"),
            "held": col("disagrees"),
            "appended": true_literal,
        }
    )
    return (
        get_latest_quoted_bars(vendor_bars)
        .join(tracked_tickers.withColumn("is_tracked", true_literal), "ticker", "left")
        .withColumn("clean", clean_ticker())
        .join(mismatch_flags, "clean", "left")
        .join(
            stored_closes.select(ticker_key, "date", true_literal.alias("is_stored")),
            ["clean", "date"],
            "left",
        )
        .select(*BAR_KEY, STOCKS.name_column, *BAR_VALUES, outcome.alias("outcome"))
    )
