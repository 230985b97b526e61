"""Time series windows and return calculations over each ticker's bars.

All windows share the same partitioning and ordering, so a job that chains any number of them and
then groups by ticker needs only one shuffle and one sort.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, max_by, min_by, when

from quotemill.functions.numeric import log_change, pct_change_sql, round_half_up_sql
from quotemill.operators.bars import BAR_KEY

# Maps new column names to SQL expressions over existing columns. DataFrames and catalog views are
# built from the same steps, so their logic stays in sync.
Step = Mapping[str, str]

BY_DATE_SQL = "PARTITION BY ticker ORDER BY date"

RETURN_STEPS = (
    {
        "bar_no": f"row_number() OVER ({BY_DATE_SQL})",
        "prev_close": f"lag(close) OVER ({BY_DATE_SQL})",
    },
    {
        "daily_return_pct": round_half_up_sql(pct_change_sql("close", "prev_close")),
        "log_return_pct": round_half_up_sql("ln(try_divide(close, prev_close)) * 100"),
    },
)


def with_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    for step in steps:
        df = df.withColumns({name: F.expr(expr) for name, expr in step.items()})
    return df


def build_steps_query(query: str, steps: Iterable[Step]) -> str:
    """Wrap ``query`` in one SELECT per step, as the SQL equivalent of ``with_steps``."""
    for step in steps:
        columns = ", ".join(f"{expr} AS {name}" for name, expr in step.items())
        query = f"SELECT *, {columns} FROM ({query})"
    return query


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date.

    With one bar per day, partition size is bounded by the date range.
    """
    return Window.partitionBy("ticker").orderBy("date")


def trailing_window(length: int) -> WindowSpec:
    """Return a window of up to ``length`` bars, ending with the current bar."""
    return ticker_window().rowsBetween(1 - length, Window.currentRow)


def expanding_window() -> WindowSpec:
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_bars(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` bars earlier, regardless of date gaps."""
    return lag(column, offset).over(ticker_window())


def lead_bars(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` bars later."""
    return lead(column, offset).over(ticker_window())


def first_by_date(column: Column | str) -> Column:
    """Aggregate to the value on the group's earliest date, even if it is null."""
    return min_by(column, "date")


def last_by_date(column: Column | str) -> Column:
    """Aggregate to the value on the group's latest date, even if it is null."""
    return max_by(column, "date")


def join_bars(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two DataFrames on ticker and date. Keys must be unique and non-null on each side.

    A regular join would shuffle both sides by ticker *and* date. Using a union and a window instead
    avoids the shuffle when the inputs are already co-partitioned by ticker.
    """
    window = Window.partitionBy("ticker").orderBy("date", "_is_left")
    has_match = lag("date").over(window) == col("date")
    right_columns = [name for name in right.columns if name not in BAR_KEY]
    return (
        left.withColumn("_is_left", lit(True))
        .unionByName(right.withColumn("_is_left", lit(False)), allowMissingColumns=True)
        .withColumns(
            {name: when(has_match, lag(name).over(window)) for name in right_columns}
        )
        .filter("_is_left")
        .drop("_is_left")
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``bar_no`` (1-based), ``prev_close`` and the rounded simple and log returns.

    A ticker's first bar is kept with null returns: it is the baseline for cumulative growth, and
    keeping it avoids joining it back later.
    """
    return with_steps(bars, RETURN_STEPS)


def has_return() -> Column:
    """Return a predicate that excludes each ticker's first bar. Use after ``with_returns``."""
    return col("bar_no") > 1


def unrounded_returns(
    closes: DataFrame, change_fn: Callable[[Column, Column], Column] = log_change
) -> DataFrame:
    """Return ``ticker, date, return_pct`` for statistics, excluding each ticker's first bar."""
    lagged_closes = closes.withColumn("prev_close", lag_bars("close")).dropna(
        subset="prev_close"
    )
    return_pct = change_fn(col("close"), col("prev_close"))
    return lagged_closes.select("ticker", "date", return_pct.alias("return_pct"))
