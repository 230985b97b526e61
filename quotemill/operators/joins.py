"""Helpers for broadcast, skew-aware and as-of joins, and for unioning DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    lead,
    least,
    lit,
    make_date,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    year,
)

from quotemill.session import get_broadcast_threshold, checkpoint_dataframe

# Per-row hash table overhead, in addition to the row's own values.
_ROW_OVERHEAD_BYTES = 64

_MAX_HOT_KEYS = 1000
_MAX_IN_LIST_KEYS = 200


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Check a conservative, single-pass size measurement against the session's broadcast threshold.

    Spark's own decision relies on estimates, or is made only after the other side is shuffled.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return threshold > 0 and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join side to compute it once, and add a broadcast hint if it is small enough."""
    checkpointed = checkpoint_dataframe(df)
    return broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose key is in the single-column DataFrame ``keys``.

    The number of keys affects only the strategy: an IN list that allows file skipping, a broadcast
    semi join, or a shuffle semi join.
    """
    (key_column,) = keys.columns
    checkpointed = checkpoint_dataframe(keys)
    key_values = [key for (key,) in checkpointed.take(_MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return lambda df: df.filter(col(key_column).isin(key_values))
    lookup = broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed
    return lambda df: df.join(lookup, key_column, "left_semi")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join potentially skewed facts to a lookup table with one row per key.

    The lookup is measured first and broadcast if it is small. Otherwise only the lookup rows for
    the 1,000 most frequent keys are broadcast, and the remaining facts use a sort-merge join. No
    remaining key can account for more than 0.1% of the facts.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)

    key_counts = facts.dropna(subset=key).groupBy(key).count()
    hot_keys = [
        row[key] for row in key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
    is_hot = col(key).isin(hot_keys)
    is_hot_or_null = col(key).isNull() | is_hot
    hot_joined = facts.filter(is_hot_or_null).join(
        broadcast(lookup.filter(is_hot)), key, how
    )
    return hot_joined.unionByName(
        facts.filter(~is_hot_or_null).join(lookup.hint("merge"), key, how)
    )


def join_as_of(
    facts: DataFrame,
    day: Column,
    series: DataFrame,
    series_date: str,
    keys: Sequence[str],
) -> DataFrame:
    """Left join each fact to the latest ``series`` row on or before its ``day``.

    Each series row is forward-filled daily until the next one, which turns the lookup into an
    equi-join that shuffles no facts. Beyond its own year it is repeated only once per year, so an
    outlier date centuries away costs little. The expanded rows are broadcast, so ``series`` needs a
    small, fixed set of ``keys``, such as the benchmark indices, and at most one row per key and date.
    """
    max_date = series.agg(F.max(series_date)).scalar()
    next_date = lead(series_date).over(Window.partitionBy(*keys).orderBy(series_date))
    intervals = series.select(
        *keys,
        struct(*series.drop(*keys).columns).alias("_row"),
        col(series_date).alias("_since"),
        coalesce(date_sub(next_date, 1), max_date).alias("_until"),
    )
    year_end = make_date(year("_since"), lit(12), lit(31))
    days = sequence("_since", least("_until", year_end))
    years = array_remove(sequence(year("_since"), year("_until")), year("_since"))
    by_day = intervals.select(
        *keys, explode(days).alias("_day"), col("_row").alias("_this_year")
    )
    by_year = intervals.select(
        *keys, explode(years).alias("_year"), col("_row").alias("_carried")
    )
    return (
        facts.withColumn("_day", when(day.isNotNull(), least(day, max_date)))
        .withColumn("_year", year("_day"))
        .join(broadcast(by_day), [*keys, "_day"], "left")
        .join(broadcast(by_year), [*keys, "_year"], "left")
        .withColumn("_row", coalesce("_this_year", "_carried"))
        .select(*facts.columns, "_row.*")
    )
