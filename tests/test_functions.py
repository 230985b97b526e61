import math
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from quotemill.functions import dates, numeric, text


def evaluate_expression(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_rounded_returns_match_decimal_arithmetic_on_ties(spark):
    # With a base of 16 or 80, many four-decimal prices produce a return on an exact rounding tie.
    closes = np.random.default_rng(0).integers(1, 2_000_000, 3000).tolist()
    pairs = [
        (Decimal(close) / 10_000, Decimal(base))
        for close in closes
        for base in (16, 80)
    ]
    rounded_return = numeric.round_half_up(
        numeric.pct_change(col("close"), col("base"))
    )

    actual = evaluate_expression(
        spark,
        rounded_return,
        "close double, base double",
        np.array(pairs, float).tolist(),
    )

    assert actual == [half_up(100 * (close - base) / base) for close, base in pairs]


def test_rounding_preserves_extreme_values_and_avoids_negative_zero(spark):
    values = [-1.00005, 1.000049999, -0.00001, 1e300, math.inf, None]
    actual = evaluate_expression(
        spark, numeric.round_half_up(col("x")), "x double", list(zip(values))
    )
    assert actual == [-1.0001, 1.0, 0.0, 1e300, math.inf, None]
    assert math.copysign(1, actual[2]) == 1


@pytest.mark.parametrize("as_text", [False, True])
def test_half_up_rounding_is_consistent_across_magnitudes(spark, as_text):
    fractions = ("00004999", "00005", "0001", "99995")
    values = [
        f"{sign}{whole}.{fraction}"
        for sign in "+-"
        for whole in (0, 12, 5_000_000)
        for fraction in fractions
    ]
    values += ["20000000.00005", "20000000.000049", "3000000000.00025", "100000000000"]
    rounded = (
        expr(numeric.round_half_up_sql("x"))
        if as_text
        else numeric.round_half_up(col("x"))
    )

    actual = evaluate_expression(
        spark, rounded, "x double", [(float(value),) for value in values]
    )

    assert actual == [half_up(Decimal(value)) for value in values]


def test_ticker_scan_filter_matches_case_and_whitespace_variants(spark):
    variants = ["SSFI.X", "\u00a0ssfi.x\t", "sSfI.x", "ßFI.X", "ſſﬁ.x", "ssfı.x"]
    rows = [(variant,) for variant in [*variants, "SSFO.X"]]
    assert {text.as_ticker(variant) for variant in variants} == {"SSFI.X"}
    assert evaluate_expression(
        spark, text.may_match_ticker("SSFI.X"), "ticker string", rows
    ) == [True] * 6 + [False]


def test_compound_growth_is_null_for_zero_days_and_on_overflow(spark):
    growth = numeric.compound_annual_growth(col("last"), col("first"), col("days"))
    rows = [(121.0, 100.0, 730), (5.0, 5.0, 0), (900.0, 0.01, 1)]
    actual = evaluate_expression(
        spark, growth, "last double, first double, days int", rows
    )
    assert actual == [pytest.approx(10), None, None]


def test_clean_ticker_trims_unicode_whitespace(spark):
    raw_tickers = [
        "\t abc.x\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}a b\n",
        "ünï.x",
        " ",
        None,
    ]
    actual = evaluate_expression(
        spark, text.clean_ticker(), "ticker string", list(zip(raw_tickers))
    )
    assert actual == ["ABC.X", "A B", "ÜNÏ.X", "", None]


def test_parse_date_prefix_ignores_offset_and_returns_null_for_invalid_dates(spark):
    date_strings = [
        "2025-09-03 00:00:00+09:00",
        "2024-02-29",
        "2025-02-29",
        "2025-9-3 00:00",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark, dates.parse_date_prefix(col("x")), "x string", list(zip(date_strings))
    )
    assert actual == [date(2025, 9, 3), date(2024, 2, 29), None, None, None, None]


def test_utc_date_rounds_down_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        datetime(2025, 1, 1, tzinfo=UTC),
    ]
    actual = evaluate_expression(
        spark, dates.utc_date(col("x")), "x timestamp", list(zip(timestamps))
    )
    assert actual == [date(1969, 12, 31), date(2025, 1, 1)]


def test_naive_datetimes_are_treated_as_utc():
    utc_plus_2 = timezone(timedelta(hours=2))
    assert dates.as_utc(datetime(2025, 1, 1, 1, tzinfo=utc_plus_2)).date() == date(
        2024, 12, 31
    )
    assert dates.as_utc(datetime(2025, 1, 1, 1)) == datetime(2025, 1, 1, 1, tzinfo=UTC)
