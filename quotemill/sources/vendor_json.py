"""Parse the second vendor's JSON responses. A malformed body never fails a job."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from quotemill.functions.dates import parse_iso_date
from quotemill.functions.numeric import finite_or_null
from quotemill.functions.text import first_matching_label
from quotemill.sources.schemas import BAR_VALUES, PRICES

# Bars are extracted as JSON strings and parsed individually, so a malformed element doesn't
# invalidate the rest. Fields are variants to preserve their JSON types, as only strings are valid.
RESPONSE_SCHEMA = "struct<bars: array<string>>"
BAR_SCHEMA = "day variant, open variant, high variant, low variant, close variant, volume variant"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(["\\]|u0022)'
_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add parsed ``bars`` for valid responses and a rejection ``reason`` where ``bars`` is null."""
    # from_json ignores trailing content after the first value. To detect it, wrap the body in an
    # array ending in a sentinel, which is reached only if the entire body is well-formed.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), col("body"), lit(","), sentinel, lit("]"))
    values = from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS)
    is_single_object = col("body").rlike(r"\A\s*\{") & (get(values, 1) == sentinel)
    # Once extracted as text, a string containing JSON would be mistaken for an object, so mask
    # escaped quotes. No valid field contains one, and a string needs them to encode a day field.
    sanitized_body = regexp_replace("body", _ESCAPED_QUOTE_OR_BACKSLASH, "?")
    bars = from_json(sanitized_body, RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS)["bars"]
    is_http_ok = col("http_status") == HTTPStatus.OK.value
    reason = first_matching_label(
        {
            "timeout": isnull("http_status"),
            "http_error": ~is_http_ok,
            "no_bars_array": is_single_object,
            "not_a_json_object": lit(True),
        }
    )
    parsed = responses.withColumn("bars", when(is_http_ok & is_single_object, bars))
    return parsed.withColumn("reason", when(isnull("bars"), reason))


def explode_vendor_bars(responses: DataFrame) -> DataFrame:
    """Return one row per bar with a valid day, keeping duplicates. ``place`` is its array index."""
    response_columns = ("response_id", "ticker", "requested_at")
    # posexplode_outer stops Spark from parsing each body again just to filter out empty arrays.
    elements = parse_responses(responses).select(
        *response_columns, posexplode_outer("bars").alias("place", "text")
    )
    bar = from_json("text", BAR_SCHEMA, _STRICT_JSON_OPTIONS)
    variant_bars = elements.select(*response_columns, "place", inline(array(bar)))
    string_fields = struct(
        *[_string_or_null(name).alias(name) for name in ("day", *BAR_VALUES)]
    )
    string_bars = variant_bars.select(
        *response_columns, "place", inline(array(string_fields))
    )
    return string_bars.select(
        *response_columns,
        "place",
        parse_iso_date(col("day")).alias("date"),
        *[
            finite_or_null(_parse_number(price, _DECIMAL_PATTERN, "double")).alias(
                price
            )
            for price in PRICES
        ],
        _parse_number("volume", _INTEGER_PATTERN, "bigint").alias("volume"),
    ).dropna(subset="date")


def _string_or_null(column: str) -> Column:
    return when(schema_of_variant(column) == "STRING", col(column).cast("string"))


def _parse_number(column: str, pattern: str, sql_type: str) -> Column:
    """Cast values matching ``pattern``; a cast alone would accept 'NaN', 'Infinity' and '1d'."""
    return when(col(column).rlike(pattern), col(column).try_cast(sql_type))
