"""Builders for synthetic test rows and datasets."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, raise_error, when

from quotemill.operators.bars import get_latest_closes
from quotemill.sources.schemas import INPUT_SCHEMAS

FIRST_DAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def weekday(offset: int) -> date:
    """Return the date ``offset`` weekdays from ``FIRST_DAY`` (a Monday, offset 0)."""
    return np.busday_offset(FIRST_DAY, offset).item()


def evening(day: date) -> datetime:
    return datetime.combine(day, time(17), UTC)


def bar(ticker: str | None, day: int, price: float, /, **overrides) -> dict:
    """Build a row for either raw price table, ingested at 17:00 UTC on its trading date."""
    return {
        "date": weekday(day),
        "ticker": ticker,
        "company_name": "Example Ltd",
        "index_name": "Example Index",
        **dict.fromkeys(("open", "high", "low", "close"), float(price)),
        "volume": 100,
        "ingested_at": evening(weekday(day)),
        **overrides,
    }


def history(ticker: str, closes: Iterable[float], first_day: int = 0) -> list[dict]:
    return [bar(ticker, day, close) for day, close in enumerate(closes, first_day)]


def vendor_bar(symbol: str | None, day: int, price: float, /, **overrides) -> dict:
    time_fields = {
        "bar_time": f"{weekday(day)} 00:00:00+02:00",
        "fetched_at": evening(weekday(day)),
    }
    return {**bar(symbol, day, price), "symbol": symbol, **time_fields, **overrides}


def action(
    ticker: str | None, day: int, kind: str | None, amount, /, **overrides
) -> dict:
    time_fields = {"ex_date": weekday(day), "fetched_at": evening(weekday(day))}
    return {
        "ticker": ticker,
        "kind": kind,
        "amount": amount,
        **time_fields,
        **overrides,
    }


def random_walk(length: int, seed: int) -> list[float]:
    return prices_from_log_returns(np.random.default_rng(seed).normal(0, 2, length))


def prices_from_log_returns(log_returns_pct: np.ndarray) -> list[float]:
    return (100 * np.exp(np.cumsum(log_returns_pct) / 100)).round(4).tolist()


def as_arrow(table: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the input schema of ``table``.

    Extra keys are ignored and missing keys become null.
    """
    columns = [column.split() for column in INPUT_SCHEMAS[table].split(",")]
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Sequence[dict], table: str = "raw_daily_prices"
) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows))


def make_closes_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return get_latest_closes(make_df(spark, rows))


def add_file(dataset_dir: str | Path, table: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to a table under ``dataset_dir``."""
    table_dir = Path(dataset_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet")


def write_dataset(dataset_dir: str | Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return the dataset path. Omitted tables are written empty."""
    for table, rows in (dict.fromkeys(INPUT_SCHEMAS, ()) | tables).items():
        add_file(dataset_dir, table, rows)
    return str(dataset_dir)


def collect_column(df: DataFrame, column: str, order_by: str = "date") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an expression that fails the task on any non-null value."""
    failing_expr = when(isnotnull(column), raise_error("lost")).otherwise(col(column))
    return df.withColumn(column, failing_expr)
