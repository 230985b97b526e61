"""Text column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lit,
    regexp_extract_all,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into an array of words; null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names.

    The struct passes through a generator, which prevents the optimizer from inlining its expression
    into every downstream filter.
    """
    columns = inline(array(struct_col))
    return df.drop(*df.select(columns).columns).select("*", columns)
