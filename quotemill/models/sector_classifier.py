"""Predict a stock's sector from its returns with a nearest-centroid classifier.

A sector's centroid is the daily mean of its stocks' normalized returns in excess of the market
mean. Each stock is assigned the sector whose centroid is most similar to its own returns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    signum,
    size,
    sqrt,
    struct,
    tanh,
    try_divide,
    when,
)

from quotemill.functions.arrays import abs_quantile
from quotemill.models.histories import MIN_RETURNS, return_histories
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.ranking import with_position
from quotemill.operators.sectors import with_sector
from quotemill.session import checkpoint_dataframe

# Hold out every Nth labeled stock as a test set for measuring prediction accuracy.
TEST_EVERY = 5


def suggest_sectors(closes: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each stock's ``role`` (train, test or unlabeled) and known and predicted sectors."""
    histories = return_histories(closes).filter(size("returns") >= MIN_RETURNS)
    stocks = checkpoint_dataframe(with_sector(_with_scale(histories), sectors))
    roles = checkpoint_dataframe(
        _assign_split_roles(
            stocks.select("ticker", col("sector").alias("known_sector"))
        )
    )
    training = roles.filter(col("role") == "train")

    centroids = _compute_sector_centroids(
        _normalize_returns(stocks.join(training, "ticker", "left_semi"))
    )
    excess = col("excess")
    similarity = try_divide(F.sum(col("move") * excess), sqrt(F.sum(excess * excess)))
    best_matches = (
        _normalize_returns(stocks)
        .drop("sector")
        .join(broadcast_if_small(centroids), "day")
        .groupBy("ticker", "sector")
        .agg(similarity.alias("agreement"))
        .groupBy("ticker")
        .agg(F.max(struct("agreement", "sector"))["sector"].alias("best_sector"))
    )
    # Fall back to the most frequent sector for stocks that share no days with the training set.
    sector_counts = training.groupBy("known_sector").count()
    fallback_sector = sector_counts.agg(
        max_by("known_sector", struct("count", "known_sector"))
    ).scalar()
    predicted = coalesce("best_sector", fallback_sector).alias("predicted_sector")
    return roles.join(best_matches, "ticker", "left").select(
        "ticker", "role", "known_sector", predicted
    )


def _assign_split_roles(stocks: DataFrame) -> DataFrame:
    is_labeled = isnotnull("known_sector")
    role = when(col("position") % TEST_EVERY == 0, "test").otherwise("train")
    labeled = with_position(stocks.filter(is_labeled), "ticker", "position").withColumn(
        "role", role
    )
    unlabeled = stocks.filter(~is_labeled).withColumn("role", lit("unlabeled"))
    return labeled.drop("position").unionByName(unlabeled)


def _with_scale(histories: DataFrame) -> DataFrame:
    """Add ``scale``, the 90th percentile of absolute returns, which is robust to outliers."""
    return histories.withColumn("scale", abs_quantile(col("returns"), 0.9))


def _normalize_returns(stocks: DataFrame) -> DataFrame:
    """Explode returns and map them to [-1, 1] with tanh, so no stock or bad tick dominates."""
    daily_returns = inline(arrays_zip("days", "returns")).alias("day", "value")
    normalized = coalesce(tanh(try_divide("value", "scale")), signum("value"))
    return stocks.select("ticker", "sector", "scale", daily_returns).withColumn(
        "move", normalized
    )


def _compute_sector_centroids(normalized_returns: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("day")
    market_mean = F.sum("total").over(day_window) / F.sum("members").over(day_window)
    return (
        normalized_returns.groupBy("sector", "day")
        .agg(F.sum("move").alias("total"), count("*").alias("members"))
        .select(
            "sector",
            "day",
            (col("total") / col("members") - market_mean).alias("excess"),
        )
    )
