"""Salt hash keys to distribute rows evenly across tasks, even when a row is heavily duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from quotemill.operators.joins import broadcast_if_small
from quotemill.session import checkpoint_dataframe


def salt_skewed_rows(
    df: DataFrame, weight: Column, limit: int
) -> tuple[DataFrame, int]:
    """Salt skewed keys in the ``spread`` hash column; return all rows and their total ``weight``.

    A key is skewed if multiple rows share it and their combined weight exceeds ``limit``. Those
    rows are rehashed by input position and checkpointed, so that a retried task sees the same
    hashes. All other rows are unchanged.
    """
    key_stats = df.groupBy("spread").agg(
        count("*").alias("rows"), F.sum(weight).alias("weight")
    )
    is_skewed = (col("rows") > 1) & (col("weight") > limit)
    total_weight, has_skew = key_stats.agg(F.sum("weight"), bool_or(is_skewed)).first()
    if has_skew:
        skewed_keys = broadcast_if_small(key_stats.filter(is_skewed).select("spread"))
        position_hash = xxhash64(monotonically_increasing_id())
        salted_df = df.join(skewed_keys, "spread", "left_semi").withColumn(
            "spread", position_hash
        )
        df = df.join(skewed_keys, "spread", "left_anti").unionByName(
            checkpoint_dataframe(salted_df)
        )
    return df, total_weight or 0
