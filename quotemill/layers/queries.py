"""Named queries that build each layer's tables and views from the input tables.

Staging and intermediate results are also registered as ``<layer>_<name>`` temporary views. Marts
are written to ``warehouse_dir``, or to a new scratch directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotemill.dataset import Dataset, Tables
from quotemill.defaults import CURRENT_YEAR
from quotemill.layers.benchmarks import BENCHMARKS, compute_benchmark_levels
from quotemill.operators.bars import rename_price_columns
from quotemill.operators.rolling import with_crossovers, with_rolling_metrics
from quotemill.operators.series import with_returns
from quotemill.sources.schemas import INDICES, STOCKS
from quotemill.warehouse import Warehouse


def crossover_signals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the days on which a stock's 30-day and 90-day moving averages cross."""
    crossovers = with_crossovers(
        with_rolling_metrics(Dataset.of(spark, tables).closes())
    )
    signals = rename_price_columns(crossovers.dropna(subset="signal"))
    return signals.select(
        "ticker", "date", "signal", "close_price", "sma_30d", "sma_90d"
    )


def benchmark_levels_by_date(
    spark: SparkSession, tables: Tables, *, benchmarks: Mapping[str, str] = BENCHMARKS
) -> DataFrame:
    """Return daily benchmark levels, both absolute and rebased to the first benchmark date."""
    return compute_benchmark_levels(Dataset.of(spark, tables).raw(INDICES), benchmarks)


def _register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df
