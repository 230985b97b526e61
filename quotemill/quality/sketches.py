"""Profile the raw table with fixed-size sketches, in one scan and without shuffling raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    input_file_name,
    isnotnull,
    lit,
    pmod,
    trunc,
    xxhash64,
)

from quotemill.functions.text import clean_ticker
from quotemill.operators.bars import filter_valid_rows

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch of this size has a count error below 0.1% of all rows.
_MAX_TRACKED_TICKERS = 4096

# Pre-merge partial sketches across this many tasks, so that no single task merges them all.
_MERGE_TASKS = 256


def estimate_active_tickers(raw: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct tickers per month, per year and overall.

    Only monthly sketches are built from rows; yearly and overall estimates union those sketches.
    """
    monthly_sketches = (
        filter_valid_rows(raw)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("ticker"), _HLL_LG_CONFIG_K).alias("tickers"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
        )
    )


def find_heavy_hitter_tickers(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all tickers with at least ``min_share`` of the rows, and none with under half that."""
    if min_share < 0.004:
        raise ValueError("The sketch is too coarse for shares below 0.4%.")
    sketch_size = lit(_MAX_TRACKED_TICKERS)
    partial_sketches = (
        raw.filter(isnotnull("ticker"))
        .groupBy(pmod(xxhash64(input_file_name()), _MERGE_TASKS))
        .agg(
            count("*").alias("row_count"),
            call_function("approx_top_k_accumulate", clean_ticker(), sketch_size).alias(
                "sketch"
            ),
        )
    )
    # Combining zero sketches fails, so group by a constant: empty input then produces no groups.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("row_count").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
    )
    # The midpoint of min_share / 2 and min_share allows for estimation error in both directions.
    threshold = 0.75 * min_share
    top_tickers = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return merged_sketch.select(
        inline(top_tickers).alias("ticker", "approx_rows"), "total_rows"
    ).filter(col("approx_rows") >= threshold * col("total_rows"))
