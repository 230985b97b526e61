"""Input table schemas and feed definitions for stock and index bars."""

from dataclasses import dataclass

PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")
BAR_VALUES_SCHEMA = "open double, high double, low double, close double, volume bigint"

SECTOR_COLUMNS = ("ticker", "company_name", "sector", "industry", "country", "currency")

_VENDOR_BARS = (
    f"symbol string, bar_time string, {BAR_VALUES_SCHEMA}, fetched_at timestamp"
)

INPUT_SCHEMAS = {
    "raw_daily_prices": (
        f"date date, ticker string, company_name string, {BAR_VALUES_SCHEMA}, ingested_at timestamp"
    ),
    "raw_benchmark_prices": (
        f"date date, ticker string, index_name string, {BAR_VALUES_SCHEMA}, ingested_at timestamp"
    ),
    "sectors": ", ".join(f"{column} string" for column in SECTOR_COLUMNS),
    "sector_csv_lines": "file_name string, line_no bigint, line string",
    "tracked_stocks": "ticker string, company_name string",
    "tracked_indices": "ticker string, index_name string",
    "vendor_bars": _VENDOR_BARS,
    "vendor_index_bars": _VENDOR_BARS,
    "vendor_actions": (
        "ticker string, ex_date date, kind string, amount double, fetched_at timestamp"
    ),
    "vendor_responses": (
        "response_id bigint, ticker string, run_date date, attempt int, requested_at timestamp, "
        "http_status int, body string"
    ),
    "risk_free_rates": "currency string, date date, rate_pct double, fetched_at timestamp",
}


@dataclass(frozen=True)
class Feed:
    """Configuration for a bar feed: its source and target tables and price validation rules."""

    raw_table: str
    vendor_table: str
    tracked_table: str
    staging_view: str
    name_column: str
    required_prices: tuple[str, ...]
    positive_prices: tuple[str, ...]

    @property
    def raw_schema(self) -> str:
        return INPUT_SCHEMAS[self.raw_table]


STOCKS = Feed(
    raw_table="raw_daily_prices",
    vendor_table="vendor_bars",
    tracked_table="tracked_stocks",
    staging_view="stage_daily_prices",
    name_column="company_name",
    required_prices=PRICES,
    positive_prices=("close", "open"),
)

# An index isn't traded, so only its closing level matters.
INDICES = Feed(
    raw_table="raw_benchmark_prices",
    vendor_table="vendor_index_bars",
    tracked_table="tracked_indices",
    staging_view="stage_benchmarks",
    name_column="index_name",
    required_prices=("close",),
    positive_prices=("close",),
)

FEEDS = (STOCKS, INDICES)
