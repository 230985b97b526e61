"""Audit the second vendor's reliability and reconcile its prices with the stored prices."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    struct,
    when,
)

from quotemill.functions.text import clean_ticker
from quotemill.operators.bars import (
    BAR_KEY,
    get_closes_for_keys,
    deduplicate_by_key,
    filter_valid_rows,
)
from quotemill.session import checkpoint_dataframe
from quotemill.sources.vendor_json import parse_responses, explode_vendor_bars

MISMATCH_PCT = 0.1


def get_reconciliation_inputs(
    responses: DataFrame, raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the vendor bars, checkpointed to avoid reparsing, and the matching stored closes."""
    vendor_bars = checkpoint_dataframe(explode_vendor_bars(responses))
    lookup_keys = vendor_bars.select(clean_ticker().alias("ticker"), "date")
    return vendor_bars, get_closes_for_keys(filter_valid_rows(raw), lookup_keys)


def reconcile_closes(
    vendor_bars: DataFrame, stored_closes: DataFrame, mismatch_pct: float = MISMATCH_PCT
) -> DataFrame:
    """Count compared days and close differences above ``mismatch_pct`` for each vendor ticker."""
    quotes = vendor_bars.filter(col("close") > 0).withColumns(
        {"ticker": clean_ticker(), "quote": col("close")}
    )
    difference_pct = 100 * F.abs(col("quote") - col("close")) / col("close")
    is_mismatch = difference_pct > mismatch_pct
    return (
        deduplicate_by_key(quotes, BAR_KEY, ["requested_at", "quote"])
        .join(stored_closes, BAR_KEY, "left")
        .groupBy("ticker")
        .agg(
            count("*").alias("quoted_days"),
            count("close").alias("compared_days"),
            count_if(is_mismatch).alias("mismatches"),
            F.min(when(is_mismatch, col("date"))).alias("first_mismatch_date"),
            F.max(difference_pct).alias("max_difference_pct"),
        )
    )


def summarize_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Report whether fetch attempts returned bars, no data or only errors, per run and ticker."""
    parsed_responses = parse_responses(responses).withColumn(
        "bar_count", array_size("bars")
    )
    max_bars = F.max("bar_count")
    status = col("http_status")
    outcome = (
        when(max_bars > 0, "loaded").when(max_bars == 0, "no_data").otherwise("failed")
    )
    return parsed_responses.groupBy("run_date", "ticker").agg(
        count_distinct("attempt").alias("attempts"),
        outcome.alias("outcome"),
        F.min(when(isnotnull("bar_count"), col("attempt"))).alias(
            "first_usable_attempt"
        ),
        bool_or(status.eqNullSafe(HTTPStatus.TOO_MANY_REQUESTS.value)).alias(
            "rate_limited"
        ),
        max_by(status, struct("requested_at", "response_id")).alias("last_http_status"),
    )
