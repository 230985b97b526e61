"""Plan the date ranges to request from the vendor. A separate client performs the requests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from quotemill.functions.dates import day_after
from quotemill.functions.text import clean_ticker
from quotemill.ingest.daily import HISTORY


def plan_fetch_windows(
    bars: DataFrame,
    gaps: DataFrame,
    tracked_tickers: DataFrame,
    run_date: date,
    completed_windows: DataFrame | None = None,
) -> DataFrame:
    """Return the missing ``[start_date, end_date)`` ranges for each tracked stock.

    ``reason`` is 'history' for dates before the stock's first valid bar (all dates if it has none),
    'new_days' for dates after its latest bar, and 'gap' for missing trading days. Windows are
    clamped to the initial load's lookback period and never extend past the run date.

    Bars alone can't distinguish a recently listed stock from a recently tracked one, so both get a
    backfill request. Requests stop once the window is contained in one of ``completed_windows``
    (``symbol, start_date, end_date``, as logged by the client), or at the latest when the first
    bar is 730 days old.
    """
    symbols = tracked_tickers.select(
        col("ticker").alias("symbol"), clean_ticker().alias("ticker")
    )
    date_bounds = bars.groupBy("ticker").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    open_ended_windows = array(
        _build_fetch_window("history", lit(None), col("first")),
        when(
            isnotnull("last"),
            _build_fetch_window("new_days", date_add("last", 1), lit(None)),
        ),
    )
    gap_windows = array(
        _build_fetch_window("gap", col("gap_start"), date_add("gap_end", 1))
    )
    windows = (
        symbols.join(date_bounds, "ticker", "left")
        .select("symbol", inline(array_compact(open_ended_windows)))
        .unionByName(symbols.join(gaps, "ticker").select("symbol", inline(gap_windows)))
        .withColumn("start_date", greatest("start_date", lit(run_date - HISTORY)))
        .withColumn("end_date", least("end_date", lit(day_after(run_date))))
        .filter(col("start_date") < col("end_date"))
    )
    if completed_windows is None:
        return windows
    is_covered = expr(
        "due.symbol = done.symbol "
        "AND done.start_date <= due.start_date AND due.end_date <= done.end_date"
    )
    return windows.alias("due").join(
        completed_windows.alias("done"), is_covered, "left_anti"
    )


def _build_fetch_window(reason: str, start: Column, end: Column) -> Column:
    return struct(
        lit(reason).alias("reason"), start.alias("start_date"), end.alias("end_date")
    )
