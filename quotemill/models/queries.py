"""Named queries that fit a model to the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.dataset import Dataset, Tables
from quotemill.defaults import CURRENT_YEAR
from quotemill.layers.benchmarks import BENCHMARKS
from quotemill.models import (
    anomalies,
    correlations,
    factors,
    forecast,
    garch,
    profiles,
    sector_classifier,
)
from quotemill.sources.schemas import INDICES


def peer_correlations(
    spark: SparkSession, tables: Tables, *, places: int = 3
) -> DataFrame:
    """Return each stock's most correlated peers in the same sector and country."""
    dataset = Dataset.of(spark, tables)
    return correlations.closest_peers(dataset.closes(), dataset.sectors(), places)


def correlation_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each country's clusters of correlated stocks, which offer little diversification."""
    dataset = Dataset.of(spark, tables)
    return correlations.linked_clusters(dataset.closes(), dataset.sectors())


def common_factor_loadings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each stock's loading on the first principal component of its country's returns."""
    dataset = Dataset.of(spark, tables)
    return factors.compute_factor_loadings(dataset.closes(), dataset.sectors())


def risk_profile_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster stocks into four risk profiles by volatility, drawdown and growth."""
    return profiles.cluster_risk_profiles(Dataset.of(spark, tables).closes())


def volatility_forecast(
    spark: SparkSession,
    tables: Tables,
    *,
    year: int = CURRENT_YEAR,
    cap_multiple: float = forecast.CAP_MULTIPLE,
) -> DataFrame:
    """Return each stock's month-end volatility forecasts alongside the realized volatility."""
    return forecast.forecast_volatility(
        Dataset.of(spark, tables).closes(), year, cap_multiple
    )


def sector_suggestions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict each stock's sector from its returns, to help fill gaps in the sector list."""
    dataset = Dataset.of(spark, tables)
    return sector_classifier.suggest_sectors(dataset.closes(), dataset.sectors())


def garch_volatility_fit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each stock's GARCH(1,1) parameters and next-day volatility forecast."""
    return garch.fit_garch(Dataset.of(spark, tables).closes())


def bad_bar_scores(
    spark: SparkSession,
    tables: Tables,
    *,
    market_ticker: str = BENCHMARKS["home_index"],
    min_sector_members: int = anomalies.MIN_SECTOR_MEMBERS,
    return_cap_pct: float = anomalies.RETURN_CAP_PCT,
) -> DataFrame:
    """Score each bar by how likely it is to be a vendor data error."""
    dataset = Dataset.of(spark, tables)
    market = dataset.closes(INDICES).filter(col("ticker") == market_ticker)
    return anomalies.compute_anomaly_scores(
        dataset.raw(),
        dataset.actions(),
        dataset.sectors(),
        market,
        min_sector_members,
        return_cap_pct,
    )
