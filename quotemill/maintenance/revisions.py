"""Time travel over the raw table, which retains every bar version with its ingestion timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from quotemill.functions.dates import as_utc
from quotemill.functions.numeric import pct_change
from quotemill.operators.bars import BAR_KEY, CLOSE_PRECEDENCE, filter_valid_rows


def compare_close_revisions(raw_df: DataFrame, known_at: datetime) -> DataFrame:
    """Compare the as-of and current values of each close dated before ``known_at``, in one pass."""
    as_of = as_utc(known_at)
    version = struct(*CLOSE_PRECEDENCE)
    close_then = col("close_then")
    close_now = col("close_now")
    change_type = (
        when(close_then.isNull(), "late")
        .when(close_then != close_now, "corrected")
        .otherwise("same")
    )
    return (
        filter_valid_rows(raw_df.filter(col("date") < as_of.date()))
        .groupBy(BAR_KEY)
        .agg(
            F.max(when(col("ingested_at") < as_of, version))["close"].alias(
                "close_then"
            ),
            F.max(version)["close"].alias("close_now"),
        )
        .withColumns(
            {
                "change_type": change_type,
                "change_pct": pct_change(close_now, close_then),
            }
        )
    )
