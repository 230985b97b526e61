from datetime import date, timedelta
from tests.rows import bar, evening, history, vendor_bar
from tests.rows import weekday as day
from tests.worked import listed, prices

STOCKS = "raw_daily_prices"
INDICES = "raw_benchmark_prices"

# Day 434 is the latest stored date, and day 444 is the run date.
VENDOR_BARS = [
    vendor_bar(ticker, day_index, 7)
    for ticker in ("A", "a")
    for day_index in (433, 434, 444, 445)
]
INCREMENTAL_LOAD_INPUTS = prices(
    [bar("OTHER", 434, 0)],
    raw_benchmark_prices=[bar("A", 433, 1)],
    vendor_bars=VENDOR_BARS,
    vendor_index_bars=VENDOR_BARS,
    tracked_stocks=[{"ticker": "A", "company_name": "Alpha"}],
    tracked_indices=[{"ticker": "A", "index_name": "Index"}],
)

# Final closes are 100, 200 and 100. The second was ingested as 999, corrected, and then resent
# with an invalid close.
CORRECTED_PRICES = prices(
    history("A", [100, 999, 100]),
    [
        bar(" a", 1, 200, ingested_at=evening(day(431))),
        bar("A", 1, 0, ingested_at=evening(day(434))),
    ],
    raw_benchmark_prices=[
        bar("^HOMEX", 0, 50),
        bar("^HOMEX", 2, 55, open=None),
        bar("^WRLDX", 1, 9),
    ],
    sectors=listed(A="Energy"),
)
METRIC_COLUMNS = "date, close_price, log_return_pct, volatility_30d, sma_30d, drawdown_from_52w_high_pct"
EXPECTED_METRIC_ROWS = [
    (day(1), 200, 69.3147, None, 200, 0),
    (day(2), 100, -69.3147, 1556.1112, 150, -50),
]


def build_delayed_bar(delay_minutes: int, **overrides) -> dict:
    return bar(
        "A",
        0,
        1,
        ingested_at=evening(day(0)) + timedelta(minutes=delay_minutes),
        **overrides
    )


STAGGERED_INGESTION_PRICES = prices(
    [
        build_delayed_bar(0, close=0.0),
        build_delayed_bar(30, date=None),
        build_delayed_bar(61, date=day(-1)),
    ]
)
