"""Parse the manually maintained company list: CSV files with a header and one company per line.

Spark's CSV reader silently repairs stray and unclosed quotes. In a hand-edited file these errors
should be reported, so each line is validated against a strict regex instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from quotemill.session import checkpoint_dataframe
from quotemill.sources.schemas import SECTOR_COLUMNS

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(SECTOR_COLUMNS)) + r"\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``file_name, line_no, line`` rows.

    Each task numbers the lines of its own file split. A per-split offset then converts these IDs
    to line numbers within the file.
    """
    split_key = ["file_path", "file_block_start"]
    lines = checkpoint_dataframe(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in (*split_key, "file_name")],
            monotonically_increasing_id().alias("id"),
            col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = (
        lines.groupBy(split_key)
        .agg(count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(
            *split_key,
            (F.sum("lines").over(file_window) - col("last_id")).alias("shift"),
        )
    )
    line_no = (col("id") + col("shift")).alias("line_no")
    return lines.join(offsets, split_key).select("file_name", line_no, "line")


def companies(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into six string columns. Empty fields become null."""
    fields = regexp_extract_all(concat("line", lit(",")), lit(f"({_FIELD_PATTERN}),"))
    valid_lines = _filter_data_lines(lines).filter(col("line").rlike(_LINE_PATTERN))
    return valid_lines.select(transform(fields, _unquote).alias("fields")).select(
        [get("fields", index).alias(name) for index, name in enumerate(SECTOR_COLUMNS)]
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``companies`` can't parse, with their file name and line number."""
    return _filter_data_lines(lines).filter(~col("line").rlike(_LINE_PATTERN))


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") != 1) & (col("line") != ""))


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(unquoted != "", unquoted)
