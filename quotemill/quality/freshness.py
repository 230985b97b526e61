"""Data freshness checks per table and per stock."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from quotemill.functions.dates import as_utc, elapsed
from quotemill.operators.bars import filter_valid_rows
from quotemill.operators.joins import union_by_name
from quotemill.sources.schemas import Feed

# Staleness thresholds. Allowing three days avoids warnings over a weekend.
WARN_AFTER = timedelta(days=3)
ERROR_AFTER = timedelta(days=7)

_HOUR = timedelta(hours=1)


def check_table_freshness(
    raw: Mapping[Feed, DataFrame], check_times: Sequence[datetime]
) -> DataFrame:
    """Return the age and status of each table's latest row at each check time.

    An empty table gets the status 'error'.
    """
    latest_loads = union_by_name(
        df.agg(F.max("ingested_at").alias("last_ingested_at")).select(
            explode(array(*[lit(as_utc(ts)) for ts in check_times])).alias(
                "checked_at"
            ),
            lit(feed.raw_table).alias("table_name"),
            "last_ingested_at",
        )
        for feed, df in raw.items()
    )
    age = elapsed(col("last_ingested_at"), col("checked_at"), _HOUR)
    return latest_loads.withColumns(
        {"age_hours": age, "status": _freshness_status(age, if_never="error")}
    )


def check_ticker_freshness(
    raw: DataFrame, tracked: DataFrame, checked_at: datetime
) -> DataFrame:
    """Return each tracked stock's freshness, since a table-level check can miss stale tickers."""
    latest_loads = (
        filter_valid_rows(raw)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("last_date"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    age = elapsed(col("last_ingested_at"), lit(as_utc(checked_at)), _HOUR)
    tracked_loads = tracked.select("ticker").join(latest_loads, "ticker", "left")
    return tracked_loads.withColumn(
        "status", _freshness_status(age, if_never="never_loaded")
    )


def _freshness_status(age_hours: Column, if_never: str) -> Column:
    return (
        when(age_hours.isNull(), if_never)
        .when(age_hours > ERROR_AFTER / _HOUR, "error")
        .when(age_hours > WARN_AFTER / _HOUR, "warn")
        .otherwise("pass")
    )
