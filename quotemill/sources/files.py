"""Batch and streaming file readers with explicit schemas."""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Reader options by file format. A record that doesn't match the schema fails the read, since
# loading it as nulls would silently lose a bar.
FORMATS = {
    "parquet": {},
    "csv": {"mode": "FAILFAST", "header": True, "enforceSchema": False, "escape": '"'},
    "json": {"mode": "FAILFAST"},
}

MAX_MICRO_BATCH_BYTES = 1024**4

# By default a stream would skip a file that is a week older than the newest one it has seen.
_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": MAX_MICRO_BATCH_BYTES}


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    format: str = "parquet",
) -> DataFrame:
    """Read and union ``paths``: files, globs or directories, partitioned by any columns or none."""
    dfs = [spark.read.load(path, format, schema, **FORMATS[format]) for path in paths]
    return _union_parts(dfs, schema) if dfs else create_empty_dataframe(spark, schema)


def stream_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    format: str = "parquet",
) -> DataFrame:
    """Stream the files under ``paths`` as they arrive, in micro-batches of bounded size."""
    options = {**_STREAM_OPTIONS, **FORMATS[format]}
    patterns = [_to_stream_path(spark, path) for path in paths]
    dfs = [
        spark.readStream.load(pattern, format, schema, **options)
        for pattern in patterns
    ]
    return _union_parts(dfs, schema)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop file system that Spark uses for ``path``; PySpark has no wrapper for it."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def write_json(spark: SparkSession, path: str, content: Mapping) -> None:
    """Write a small JSON metadata file, failing if it already exists."""
    with closing(
        get_file_system(spark, path).create(hadoop_path(spark, path), False)
    ) as output:
        output.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, returning an empty dict if it doesn't exist."""
    fs = get_file_system(spark, path)
    file_path = hadoop_path(spark, path)
    if not fs.exists(file_path):
        return {}
    with closing(fs.open(file_path)) as source:
        return json.loads(source.readAllBytes())


def _union_parts(dfs: Sequence[DataFrame], schema: StructType) -> DataFrame:
    return reduce(DataFrame.union, [df.select(schema.names) for df in dfs])


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since streaming sources reject plain file paths."""
    if not get_file_system(spark, path).isFile(hadoop_path(spark, path)):
        return path
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}{{{name}}}"
