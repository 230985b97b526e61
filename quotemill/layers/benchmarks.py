"""Benchmark index levels, pivoted to one row per date."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from quotemill.functions.numeric import rebase_to_100
from quotemill.functions.text import clean_ticker
from quotemill.operators.bars import has_valid_prices
from quotemill.sources.schemas import INDICES

# Default benchmarks, mapping column prefix to ticker.
BENCHMARKS = {"home_index": "^HOMEX", "world_index": "^WRLDX"}


def pivot_benchmark_closes(
    index_bars: DataFrame, benchmarks: Mapping[str, str] = BENCHMARKS
) -> DataFrame:
    """Pivot to one row per date, with each benchmark's maximum close as ``<prefix>_close``."""
    return index_bars.groupBy("date").agg(
        *[
            F.max(_close_for_ticker(ticker)).alias(f"{name}_close")
            for name, ticker in benchmarks.items()
        ]
    )


def compute_benchmark_levels(
    raw_bars: DataFrame, benchmarks: Mapping[str, str] = BENCHMARKS
) -> DataFrame:
    """Return each benchmark's daily close and its rebased value as ``<prefix>_normalized``.

    All benchmarks share one base date, the first on which any index has a close. A benchmark
    without a close on that date has null normalized values. Levels are not forward-filled over
    holidays.
    """
    valid_bars = raw_bars.filter(col("date").isNotNull() & has_valid_prices(INDICES))
    valid_bars = valid_bars.withColumn("ticker", clean_ticker())
    min_closes = [
        F.min(_close_for_ticker(ticker)).alias(name)
        for name, ticker in benchmarks.items()
    ]
    min_closes_by_date = valid_bars.groupBy("date").agg(
        struct(*min_closes).alias("closes")
    )
    base_closes = min_closes_by_date.agg(min_by("closes", "date")).scalar()
    normalized_columns = {
        f"{name}_normalized": rebase_to_100(col(f"{name}_close"), col("_bases")[name])
        for name in benchmarks
    }
    levels = pivot_benchmark_closes(valid_bars, benchmarks).withColumn(
        "_bases", base_closes
    )
    return levels.withColumns(normalized_columns).drop("_bases")


def _close_for_ticker(ticker: str) -> Column:
    return when(col("ticker") == ticker, col("close"))
