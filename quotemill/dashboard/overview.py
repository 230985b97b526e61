"""Market-wide dashboard views, built from a stored or freshly computed summary mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from quotemill.operators.ranking import medians
from quotemill.operators.sectors import UNKNOWN
from quotemill.session import checkpoint_dataframe

ALL = "All"

_RETURN, _RISK = "cagr_pct", "avg_volatility_30d"


def assign_risk_return_quadrants(summary: DataFrame) -> DataFrame:
    """Assign each stock a risk-return quadrant relative to the medians across stocks."""
    points = summary.select("ticker", "sector", _RETURN, _RISK, "sharpe_proxy")
    points = checkpoint_dataframe(points).dropna(subset=[_RETURN, _RISK])
    center = medians(points, [_RETURN, _RISK]).select(struct("*")).scalar()

    def classify_by_median(column: str, label: str) -> Column:
        is_above_median = col(column) > col(f"center.median_{column}")
        return when(is_above_median, f"high_{label}").otherwise(f"low_{label}")

    quadrant = concat_ws(
        "_", classify_by_median(_RETURN, "return"), classify_by_median(_RISK, "risk")
    )
    return (
        points.withColumn("center", center)
        .withColumn("quadrant", quadrant)
        .drop("center")
    )


def compute_headline_kpis(summary: DataFrame) -> DataFrame:
    """Compute the dashboard's headline KPIs. Always returns exactly one row."""
    columns = (
        "ticker",
        "last_date",
        "return_ytd_pct",
        "current_volatility_30d",
        "max_drawdown_pct",
    )
    stocks = checkpoint_dataframe(summary.select(*columns))
    ytd_return = col("return_ytd_pct")
    return stocks.agg(
        count("*").alias("stocks"),
        F.max("last_date").alias("latest_date"),
        count_if(ytd_return > 0).alias("ytd_gainers"),
        count_if(ytd_return < 0).alias("ytd_losers"),
        medians(stocks, ["return_ytd_pct"]).scalar().alias("median_ytd_pct"),
        _ticker_with_lowest(-ytd_return).alias("best_ytd_ticker"),
        _ticker_with_lowest(ytd_return).alias("worst_ytd_ticker"),
        avg("current_volatility_30d").alias("avg_current_volatility"),
        F.min("max_drawdown_pct").alias("worst_drawdown_pct"),
    )


def build_risk_rollup(summary: DataFrame) -> DataFrame:
    """Aggregate risk and return by industry, sector and market, each from stock-level rows."""
    group_keys = ["level", "sector", "industry"]
    stocks = summary.select(
        "ticker", "sector", "industry", _RETURN, _RISK, "max_drawdown_pct"
    )
    level = col("level")
    stocks_by_level = (
        checkpoint_dataframe(stocks)
        .fillna(UNKNOWN, ["sector", "industry"])
        .withColumn("level", explode(lit(["industry", "sector", "market"])))
        .withColumn("sector", when(level == "market", ALL).otherwise(col("sector")))
        .withColumn(
            "industry", when(level == "industry", col("industry")).otherwise(ALL)
        )
    )
    group_stats = stocks_by_level.groupBy(group_keys).agg(
        count("*").alias("stocks"),
        F.min("max_drawdown_pct").alias("worst_drawdown_pct"),
        _ticker_with_lowest(-col(_RISK)).alias("riskiest_ticker"),
    )
    return group_stats.join(
        medians(stocks_by_level, [_RETURN, _RISK], group_keys), group_keys, "left"
    ).select(
        *group_keys,
        "stocks",
        f"median_{_RETURN}",
        col(f"median_{_RISK}").alias("median_volatility_30d"),
        "worst_drawdown_pct",
        "riskiest_ticker",
    )


def _ticker_with_lowest(value: Column) -> Column:
    """Aggregate to the ticker with the lowest non-null value, breaking ties by ascending ticker."""
    return min_by("ticker", when(value.isNotNull(), struct(value, "ticker")))
