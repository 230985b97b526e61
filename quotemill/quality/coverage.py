"""Validate the manually maintained sector seed against the stocks that have prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode

from quotemill.functions.text import matching_labels
from quotemill.operators.bars import filter_valid_rows


def find_seed_issues(raw: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return one row per ticker and seed issue.

    Seed tickers are not normalized, because the marts join them as written: a lowercase entry is
    reported as unpriced, and its stock as unlisted.
    """
    price_counts = (
        filter_valid_rows(raw)
        .groupBy("ticker")
        .agg(count_distinct("date").alias("price_days"))
    )
    seed_counts = (
        sectors.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(count("*").alias("seed_rows"), count_distinct("sector").alias("sectors"))
    )
    issues = matching_labels(
        {
            "unlisted": col("seed_rows") == 0,
            "unpriced": col("price_days") == 0,
            "repeated": col("seed_rows") > 1,
            "conflicting": col("sectors") > 1,
            "no_sector": col("sectors") == 0,
        }
    )
    return (
        price_counts.join(seed_counts, "ticker", "full")
        .fillna(0, ["seed_rows", "price_days"])
        .select("ticker", explode(issues).alias("problem"), "seed_rows", "price_days")
    )
