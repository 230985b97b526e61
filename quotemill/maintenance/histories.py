"""Merge new, late and corrected bars into stored history, at a cost proportional to the batch.

Tables are partitioned by quarter and sorted by ticker. A new day needs about a year of lookback,
so only recent quarters are scanned, regardless of history length. Older quarters are read only
for tickers that need them: those with a late-arriving bar or too few recent bars.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    expr,
    lit,
    percentile_approx,
    row_number,
    unix_date,
    when,
)

from quotemill.maintenance.bar_tables import BarTable, write_quarters
from quotemill.operators.bars import BAR_KEY, deduplicate_bars
from quotemill.operators.joins import build_key_filter
from quotemill.operators.partitions import repartition_by_ticker
from quotemill.operators.series import expanding_window, ticker_window, lead_bars
from quotemill.session import checkpoint_dataframe
from quotemill.sources.tables import KeyedTable
from quotemill.warehouse import Warehouse

# Conservative calendar days per bar, allowing for weekends, holidays and data a few weeks late.
_DAYS_PER_BAR = 1.65


def quarterly_table(
    warehouse: Warehouse, layer: str, name: str, schema: str
) -> KeyedTable:
    """Return a table keyed by ticker and date, partitioned by quarter for file skipping."""
    return KeyedTable(
        warehouse.spark,
        warehouse.path(layer, name),
        schema,
        BAR_KEY,
        write=write_quarters,
    )


def history_table(warehouse: Warehouse, layer: str, name: str, schema: str) -> BarTable:
    """Return a table for use with ``get_bars_around_changes``.

    ``is_first`` flags each ticker's first bar, so lookback reads can stop there.
    """
    return BarTable(
        warehouse, layer, name, f"{schema}, is_first boolean", quarterly=True
    )


def build_batch_date_filter(batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter on the batch's dates that can be pushed down to scans.

    The collected list is bounded by the number of calendar dates.
    """
    days = [day for (day,) in batch.select(unix_date("date")).distinct().collect()]
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in days)
    return lambda df: df.filter(f"date IN ({dates_sql or 'NULL'})")


def get_bars_around_changes(
    table: BarTable,
    incoming_df: DataFrame,
    precedence: Sequence[str],
    lookback: int,
    n_partitions: int,
) -> DataFrame:
    """Return the merged bars within ``lookback`` bars before or after each change.

    An incoming bar is a change if it is new or outranks the stored bar by ``precedence``, so
    out-of-order and duplicate deliveries are safe. ``since_change`` counts the bars since the last
    change. Rows where it is at most ``lookback`` have a complete lookback window. Rows where it is
    at most 1 must be written back, since their ``is_first`` flag may have changed.

    Stored bars are not shuffled if ``n_partitions`` comes from ``table.make_room``.
    """
    merged_df = incoming_df.select(*BAR_KEY, *precedence, lit(False).alias("is_stored"))
    if table.version() is None:
        merged_df = repartition_by_ticker(merged_df, n_partitions)
    else:
        merged_df = repartition_by_ticker(checkpoint_dataframe(merged_df), n_partitions)
        stored_df = _read_lookback_bars(table, merged_df, lookback).withColumn(
            "is_stored", lit(True)
        )
        combined_df = repartition_by_ticker(
            merged_df.unionByName(stored_df.select(merged_df.columns)), n_partitions
        )
        merged_df = deduplicate_bars(combined_df, [*precedence, "is_stored"])

    position = col("position")
    last_change = col("last_change")
    unbounded_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lead_last_change = coalesce(
        lead_bars(last_change, lookback), F.max(last_change).over(unbounded_window)
    )
    return (
        merged_df.withColumn("position", row_number().over(ticker_window()))
        .withColumn(
            "last_change",
            F.max(when(~col("is_stored"), position)).over(expanding_window()),
        )
        .withColumn("is_needed", lead_last_change >= position - lookback)
        .filter("is_needed")
        .withColumns(
            {"is_first": position == 1, "since_change": position - last_change}
        )
        .select(*BAR_KEY, *precedence, "is_first", "since_change")
    )


def _read_lookback_bars(
    table: BarTable, incoming_df: DataFrame, lookback: int
) -> DataFrame:
    """Read each affected ticker's history from at least ``lookback`` bars before its new ones."""
    epoch_day = unix_date("date")
    affected_tickers = incoming_df.groupBy("ticker").agg(
        F.min(epoch_day).alias("since")
    )
    median_start = lit(
        affected_tickers.agg(percentile_approx("since", 0.5)).first()[0]
    ).cast("int")
    is_recent = col("date") >= date_from_unix_date(
        median_start - round(lookback * _DAYS_PER_BAR)
    )

    filter_affected = build_key_filter(affected_tickers.select("ticker"))
    recent_df = table.read(lambda df: filter_affected(df.filter(is_recent)))
    has_full_lookback = (count_if(epoch_day < col("since")) >= lookback) | bool_or(
        "is_first"
    )
    # In a join, Spark recognizes a union's partitioning only if the join key has a new alias.
    joined_df = recent_df.withColumnRenamed("ticker", "_key").join(
        affected_tickers, expr("_key = ticker")
    )
    coverage_df = joined_df.groupBy("ticker").agg(has_full_lookback.alias("has_enough"))
    incomplete_tickers = affected_tickers.join(
        coverage_df.filter("has_enough"), "ticker", "left_anti"
    )
    filter_incomplete = build_key_filter(incomplete_tickers.select("ticker"))
    return recent_df.unionByName(
        table.read(lambda df: filter_incomplete(df.filter(~is_recent)))
    )
