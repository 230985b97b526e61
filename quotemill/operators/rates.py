"""Risk-free interest rates, joined to stocks by currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    sequence,
)

from quotemill.functions.numeric import is_finite
from quotemill.functions.text import clean_ticker
from quotemill.operators.bars import deduplicate_by_key
from quotemill.operators.joins import broadcast_if_small

# Rates are forward-filled over weekends, holidays and outages for at most this many days.
MAX_RATE_AGE_DAYS = 45


def get_daily_rates(raw_rates: DataFrame) -> DataFrame:
    """Return forward-filled ``currency, day, rate_pct`` from each date's latest valid record."""
    valid = raw_rates.dropna(subset=["currency", "date"]).filter(
        is_finite(col("rate_pct"))
    )
    valid = valid.withColumn("currency", clean_ticker("currency"))
    rates = deduplicate_by_key(valid, ["currency", "date"], ["fetched_at", "rate_pct"])
    next_date = lead("date").over(Window.partitionBy("currency").orderBy("date"))
    valid_until = least(date_sub(next_date, 1), date_add("date", MAX_RATE_AGE_DAYS))
    days = explode(sequence("date", "until"))
    return rates.withColumn("until", valid_until).select(
        "currency", days.alias("day"), "rate_pct"
    )


def with_rate(
    df: DataFrame, date_column: str, sectors: DataFrame, raw_rates: DataFrame
) -> DataFrame:
    """Add ``rate_pct`` for the ticker's currency as of ``date_column``, or null if unavailable."""
    currencies = sectors.groupBy("ticker").agg(
        F.min(clean_ticker("currency")).alias("currency")
    )
    rates = broadcast_if_small(
        get_daily_rates(raw_rates).withColumnRenamed("day", date_column)
    )
    return df.join(currencies, "ticker", "left").join(
        rates, ["currency", date_column], "left"
    )
