"""Normalization of tickers and names.

The rules are written as SQL strings because staging view definitions are stored in the catalog
as text.
"""

import operator
from collections.abc import Mapping
from functools import cache, reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, when

# The code points with Unicode's White_Space property. A plain trim removes only 0x20.
_WHITE_SPACE = (
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200A + 1),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

# All cased letters are in the first two Unicode planes.
_CASED_CODE_POINT_LIMIT = 0x20000
_TICKER_PREFIX_LENGTH = 4


def trim_whitespace_sql(column: str) -> str:
    """Return a SQL expression that trims Unicode whitespace.

    Trimming a character set is slow, so it is skipped when both ends are visible ASCII.
    """
    escapes = "".join(f"\\u{code_point:04X}" for code_point in _WHITE_SPACE)
    has_visible_ascii_ends = " AND ".join(
        f"substr(binary(`{column}`), {position}, 1) BETWEEN binary('!') AND binary('~')"
        for position in (1, -1)
    )
    return f"if({has_visible_ascii_ends}, `{column}`, btrim(`{column}`, '{escapes}'))"


def clean_ticker_sql(column: str = "ticker") -> str:
    return f"upper({trim_whitespace_sql(column)})"


def trim_whitespace(column: str) -> Column:
    """Remove leading and trailing Unicode whitespace from a column."""
    return expr(trim_whitespace_sql(column))


def clean_ticker(column: str = "ticker") -> Column:
    """Normalize a ticker column by trimming and uppercasing it."""
    return expr(clean_ticker_sql(column))


def as_ticker(text: str) -> str:
    """Normalize a user-supplied ticker string with the same rules as ``clean_ticker``."""
    return text.strip("".join(map(chr, _WHITE_SPACE))).upper()


def may_match_ticker(ticker: str, column: str = "ticker") -> Column:
    """Build a prefilter matching all raw variants of a normalized ticker, with few false positives.

    It only looks for case variants of the ticker's prefix, which Parquet can check against a row
    group's dictionary. Characters that uppercase to multiple letters, such as sharp s (U+00DF),
    are matched literally.
    """
    prefix = ticker[:_TICKER_PREFIX_LENGTH]
    uppercase_map = _build_uppercase_map()
    case_variants = [
        [char, *(lower for lower, upper in uppercase_map.items() if upper == char)]
        for char in prefix
    ]
    expanding_chars = [
        lower
        for lower, upper in uppercase_map.items()
        if len(upper) > 1 and upper[0] in prefix
    ]
    substrings = [*map("".join, product(*case_variants)), *expanding_chars]
    return reduce(operator.or_, map(col(column).contains, substrings))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


@cache
def _build_uppercase_map() -> dict[str, str]:
    chars = map(chr, range(_CASED_CODE_POINT_LIMIT))
    return {char: char.upper() for char in chars if char != char.upper()}
