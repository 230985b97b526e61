"""A forecast of next month's volatility, made at each month's last bar.

A single regression, pooled over all stocks, combines volatilities over windows from two weeks to a
year, following Corsi's heterogeneous autoregressive (HAR) model (2009). Returns are winsorized
first, since outliers from bad ticks or splits have no predictive value for the next month.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    element_at,
    explode,
    expm1,
    greatest,
    last_day,
    least,
    lit,
    log1p,
    posexplode,
    reverse,
    sequence,
    size,
    sqrt,
    stddev_samp,
    when,
)

from quotemill.functions.arrays import abs_quantile
from quotemill.functions.numeric import annualize_volatility
from quotemill.models.histories import return_histories
from quotemill.session import checkpoint_dataframe

# All lengths are measured in bars.
HORIZON = 21
MIN_HISTORY = 90
BASELINE_WINDOW = 30
FEATURE_WINDOWS = (10, 30, 90, 252)

# Absolute returns are capped at this multiple of their 90th percentile over the trailing year.
CAP_MULTIPLE = 3.0

# Ridge penalty that shrinks the forecast toward the unweighted mean of the features.
_SHRINKAGE = 1.0
_FEATURES = [f"log_volatility_{num_bars}" for num_bars in FEATURE_WINDOWS]


def forecast_volatility(
    closes: DataFrame, year: int, cap_multiple: float = CAP_MULTIPLE
) -> DataFrame:
    """Return predicted and realized volatility for ``year``, training only on earlier years.

    The model fits a correction to the unweighted mean of the features. The correction shrinks
    with fewer training months, and is zero when there are none.
    """
    samples = checkpoint_dataframe(build_month_end_samples(closes, cap_multiple))
    terms = [lit(1.0), *map(col, _FEATURES)]
    feature_mean = sum(terms[1:]) / len(_FEATURES)
    columns = [*terms, log1p("actual") - feature_mean]
    training = samples.filter(col("outcome_date") < date(year, 1, 1))
    sums = training.agg(
        *(F.sum(term * column) for term in terms for column in columns)
    ).first()
    moments = np.array([total or 0.0 for total in sums]).reshape(
        len(terms), len(columns)
    )
    weights = np.linalg.solve(
        moments[:, :-1] + _SHRINKAGE * np.eye(len(terms)), moments[:, -1]
    )
    correction = sum(
        term * weight for term, weight in zip(terms, weights.tolist(), strict=True)
    )
    predicted = greatest(expm1(feature_mean + correction), lit(0.0))
    return samples.filter(F.year("date") == year).select(
        "ticker", "date", "baseline", "actual", predicted.alias("predicted")
    )


def build_month_end_samples(
    closes: DataFrame, cap_multiple: float = CAP_MULTIPLE
) -> DataFrame:
    """Build trailing features at each month end, labeled with the ``actual`` forward volatility."""
    position = col("position")
    age = col("age")
    daily_return = col("value")

    def date_at(index: Column) -> Column:
        return date_from_unix_date(element_at("days", index))

    def is_month_end(index: Column) -> Column:
        return last_day(date_at(index)) < date_at(index + 1)

    def mask_to_window(num_bars: int, column: Column) -> Column:
        return when(age.between(0, num_bars - 1), column)

    lookback = least(position, lit(max(FEATURE_WINDOWS)))
    start_index = position - lookback + 1
    cap = cap_multiple * abs_quantile(F.slice("returns", start_index, lookback), 0.9)
    capped = least(F.abs(daily_return), col("cap"))
    features = [
        log1p(
            annualize_volatility(sqrt(avg(mask_to_window(num_bars, capped * capped))))
        ).alias(name)
        for num_bars, name in zip(FEATURE_WINDOWS, _FEATURES, strict=True)
    ]
    positions = sequence(lit(MIN_HISTORY), size("returns") - HORIZON)
    return (
        return_histories(closes)
        .filter(size("returns") >= MIN_HISTORY + HORIZON)
        .withColumn("position", explode(F.filter(positions, is_month_end)))
        .select(
            "ticker",
            date_at(position).alias("date"),
            date_at(position + HORIZON).alias("outcome_date"),
            cap.alias("cap"),
            reverse(F.slice("returns", start_index, lookback + HORIZON)).alias(
                "newest_first"
            ),
        )
        .select("*", posexplode("newest_first").alias("index", "value"))
        .withColumn("age", col("index") - HORIZON)
        .groupBy("ticker", "date", "outcome_date")
        .agg(
            annualize_volatility(
                stddev_samp(mask_to_window(BASELINE_WINDOW, daily_return))
            ).alias("baseline"),
            annualize_volatility(stddev_samp(when(age < 0, daily_return))).alias(
                "actual"
            ),
            *features,
        )
    )
