"""Rounding helpers and return calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, least, lit, ln, rint, signum, try_divide, when

TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365

# Published metrics have four decimal places; a tick is one unit in the last place.
METRIC_DECIMALS = 4
TICKS_PER_UNIT = 10.0**METRIC_DECIMALS

# Upper bounds on the floating-point error of a mean or a percentage change, in units of the last
# retained decimal place. The relative term scales with the value; the absolute term covers
# cancellation when subtracting nearly equal prices.
_RELATIVE_ERROR = 1.5e-15
_ABSOLUTE_ERROR = 1e-9
_MAX_ROUNDING_ADJUSTMENT = 0.25

# Doubles at or above this magnitude are always integers and need no rounding.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def round_half_up(value: Column, decimals: int = METRIC_DECIMALS) -> Column:
    """Round half away from zero, matching decimal arithmetic on the same prices.

    A mean of exactly 10.00005 may evaluate slightly lower in floating point, so ``round`` would
    round it down, which can shift a crossover by a day. Adding the error bound to the magnitude
    resolves these ties and avoids the per-row BigDecimal allocation in ``round``.
    """
    scale = 10.0**decimals
    magnitude = F.abs(value) * scale
    epsilon = least(
        magnitude * _RELATIVE_ERROR + _ABSOLUTE_ERROR, lit(_MAX_ROUNDING_ADJUSTMENT)
    )
    without_negative_zero = signum(value) * rint(magnitude + epsilon) / scale + 0.0
    return when(magnitude < _DOUBLE_INTEGER_THRESHOLD, without_negative_zero).otherwise(
        value
    )


def round_half_up_sql(value: str) -> str:
    """Return the SQL equivalent of ``round_half_up`` at metric precision, for view definitions."""
    magnitude = f"abs({value}) * {TICKS_PER_UNIT}D"
    epsilon = f"least({magnitude} * {_RELATIVE_ERROR}D + {_ABSOLUTE_ERROR}D, {_MAX_ROUNDING_ADJUSTMENT}D)"
    result = f"signum({value}) * rint({magnitude} + {epsilon}) / {TICKS_PER_UNIT}D + 0D"
    return f"if({magnitude} < {_DOUBLE_INTEGER_THRESHOLD}D, {result}, {value})"


def to_ticks(metric: Column) -> Column:
    """Scale a rounded metric to whole ticks so that sums are exact regardless of order."""
    return rint(metric * TICKS_PER_UNIT)


def mean_of_metric(metric: Column) -> Column:
    """Aggregate a rounded metric to its mean without floating-point summation error."""
    return avg(to_ticks(metric)) / TICKS_PER_UNIT


def pct_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is 0."""
    return try_divide(value - base, base) * 100


def pct_change_sql(value: str, base: str) -> str:
    return f"try_divide({value} - {base}, {base}) * 100"


def log_change(value: Column, base: Column) -> Column:
    """Compute the log return from ``base`` to ``value``, in percent."""
    return ln(try_divide(value, base)) * 100


def rebase_to_100(value: Column, base: Column) -> Column:
    """Rescale ``value`` so that ``base`` equals 100, and round the result."""
    return round_half_up(try_divide(value, base) * 100)


def annualize_volatility(daily_stddev: Column) -> Column:
    """Annualize a daily standard deviation, assuming independent daily returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def compound_annual_growth(
    end_value: Column, start_value: Column, calendar_days: Column
) -> Column:
    """Return the CAGR in percent, or null for a zero-day period or on double overflow."""
    exponent = try_divide(lit(float(CALENDAR_DAYS_PER_YEAR)), calendar_days)
    return finite_or_null(
        (F.pow(try_divide(end_value, start_value), exponent) - 1) * 100
    )
