"""Deduplicate the manually maintained sector seed by ticker to prevent join fan-out.

The seed grows with the market, so no join forces a broadcast of it. Jobs join it on ``ticker``
after their window functions, when the bars are already partitioned by that key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

UNKNOWN = "Unknown"

_PROFILE = ("sector", "industry", "company_name")


def get_company_profiles(sectors: DataFrame) -> DataFrame:
    """Return each ticker's first ``profile``, ordered by sector, industry and name, nulls last."""
    sort_keys = [key for name in _PROFILE for key in (isnull(name), col(name))]
    first_entries = sectors.groupBy("ticker").agg(
        F.min(struct(*sort_keys)).alias("entry")
    )
    profile = struct(*[f"entry.{name}" for name in _PROFILE])
    return first_entries.select("ticker", profile.alias("profile"))


def classifications(sectors: DataFrame) -> DataFrame:
    """Return each ticker's minimum non-null ``sector`` and ``country``.

    The two values may come from different rows.
    """
    return sectors.groupBy("ticker").agg(
        F.min("sector").alias("sector"), F.min("country").alias("country")
    )


def with_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add the ticker's ``sector``, or null if the seed has none."""
    return df.join(
        classifications(sectors).select("ticker", "sector"), "ticker", "left"
    )
