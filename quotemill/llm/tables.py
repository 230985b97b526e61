"""Read corpus tables and materialize intermediate tables between operator steps."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import new_scratch_path
from quotemill.sources.files import get_file_system, hadoop_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage and clean up its shuffle files.

    Unlike a checkpoint, the table is well compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.option("parquet.enable.dictionary", False)
        writer.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` with ``stored`` in a temporary directory that is deleted on exit."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    try:
        yield stored(df, path)
    finally:
        get_file_system(spark, path).delete(hadoop_path(spark, path), True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    spark: SparkSession, total: int | None, per_partition: int
) -> int:
    """Return the shuffle partition count, raised if needed to keep each to ``per_partition``."""
    return max(get_shuffle_partitions(spark), math.ceil((total or 0) / per_partition))
