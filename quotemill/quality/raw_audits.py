"""Audits of the raw tables as loaded: rejected rows, duplicate keys and daily load volumes."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)

from quotemill.functions.dates import utc_date
from quotemill.functions.text import clean_ticker, first_matching_label
from quotemill.layers.staging import PRICE_LIMIT
from quotemill.operators.bars import BAR_KEY, has_bar_key, filter_valid_rows
from quotemill.operators.joins import union_by_name
from quotemill.sources.schemas import Feed
from quotemill.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_tables(
    audit_fn: Callable[[DataFrame, Feed], DataFrame], raw: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Audit each raw table and union the results, with ``table_name`` as the first column."""
    return union_by_name(
        audit_fn(df, feed).select(lit(feed.raw_table).alias("table_name"), "*")
        for feed, df in raw.items()
    )


def rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return exactly the rows that staging drops, with raw values and a leading ``reason``."""

    def any_price_matches(predicate: Callable[[Column], Column]) -> Column:
        return reduce(or_, (predicate(col(price)) for price in feed.required_prices))

    reason = first_matching_label(
        {
            "missing_price": any_price_matches(isnull),
            "not_a_number": any_price_matches(
                lambda price: F.abs(price) >= PRICE_LIMIT
            ),
            **{
                f"{price}_not_positive": col(price) <= 0
                for price in feed.positive_prices
            },
        }
    )
    df = raw.withColumnRenamed(feed.name_column, "name")
    return df.select(reason.alias("reason"), "*").dropna(subset="reason")


def count_rejections(rejected: DataFrame) -> DataFrame:
    """Count rejected rows by table and reason."""
    return rejected.groupBy("table_name", "reason").agg(count("*").alias("row_count"))


def quarantine_rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Rebuild the quarantine table from the raw tables and log row counts by table and reason."""
    rejected = audit_tables(rejected_rows, warehouse.raw_tables())
    quarantined = warehouse.snapshot("quarantine", "price_rows").replace(rejected)
    for table_name, reason, row_count in sorted(
        count_rejections(quarantined).collect()
    ):
        log.info("%s: %d rows rejected as %s", table_name, row_count, reason)
    return quarantined


def repeated_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Find (ticker, date) keys with multiple valid rows and summarize how the duplicates differ."""
    return (
        filter_valid_rows(raw, feed)
        .groupBy(BAR_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("close").alias("distinct_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(col("row_count") > 1)
    )


def count_daily_loads(raw: DataFrame) -> DataFrame:
    """Count total, new, duplicate and late-arriving rows per UTC ingestion date."""
    df = raw.select(
        utc_date(col("ingested_at")).alias("load_day"),
        clean_ticker().alias("ticker"),
        "date",
    )
    totals = df.groupBy("load_day").agg(
        count("*").alias("row_count"),
        count_distinct("ticker").alias("ticker_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        count_if(has_bar_key()).alias("keyed_rows"),
        count_if(col("date") < col("load_day")).alias("late_rows"),
    )
    first_loads = (
        df.filter(has_bar_key())
        .groupBy(BAR_KEY)
        .agg(F.min("load_day").alias("load_day"))
    )
    new_key_count = coalesce("count", lit(0))
    return totals.join(
        first_loads.groupBy("load_day").count(), "load_day", "left"
    ).select(
        *("load_day", "row_count", "ticker_count", "min_date", "max_date"),
        new_key_count.alias("new_keys"),
        (col("keyed_rows") - new_key_count).alias("repeat_rows"),
        "late_rows",
    )
