"""A small market dataset covering every input table and all known edge cases.

All companies, prices and vendor responses, including the malformed ones, are synthetic test data.
"""

import json
import math
from datetime import date, timedelta

import numpy as np

from quotemill.sources.schemas import SECTOR_COLUMNS
from tests.rows import (
    action,
    bar,
    evening,
    history,
    prices_from_log_returns,
    random_walk,
    vendor_bar,
    weekday,
)

# The stored history covers the weekdays from 2024-01-01 through 2025-08-29.
DAYS = 435

SECTORS = ("Energy", "Health", "Retail")
REGULAR = [f"S{i:02d}.X" for i in range(18)]
IDENTICAL_TICKERS = ("TWIN1.X", "TWIN2.X", "TWIN3.X")
HOT_TICKER = "VELQ.ZQ"

_BAD_PRICES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)


def make_edge_case_market() -> dict[str, list[dict]]:
    tracked_tickers = [*REGULAR, HOT_TICKER, "NEW.X", "SILENT.X", "lower.x"]
    return {
        "raw_daily_prices": _shuffle_rows(_make_stock_rows()),
        "raw_benchmark_prices": _shuffle_rows(_make_index_rows()),
        "sectors": _make_companies(),
        "sector_csv_lines": _make_csv_lines(),
        "tracked_stocks": [
            {"ticker": ticker, "company_name": f" {ticker} AG"}
            for ticker in tracked_tickers
        ],
        "tracked_indices": [
            {"ticker": ticker, "index_name": ticker} for ticker in ("^HOMEX", "^WRLDX")
        ],
        "vendor_bars": _make_vendor_rows(
            [*REGULAR[:6], "lower.x"], whole_history_of="NEW.X"
        ),
        "vendor_index_bars": _make_vendor_rows(["^HOMEX"], whole_history_of="^WRLDX"),
        "vendor_actions": _make_actions(),
        "vendor_responses": _make_responses(),
        "risk_free_rates": _make_rates(),
    }


def _shuffle_rows(rows: list[dict]) -> list[dict]:
    return [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]


def _make_regular_rows() -> list[dict]:
    """Build price histories with varying sector correlation, gaps, late starts and early ends."""
    rng = np.random.default_rng(1)
    sector_returns = rng.normal(0, 1.5, (len(SECTORS), DAYS))
    rows = []
    for i, ticker in enumerate(REGULAR):
        closes = prices_from_log_returns(
            sector_returns[i % 3] + rng.normal(0, 0.5 + i / 10, DAYS)
        )
        start_day, end_day = {4: (300, DAYS), 5: (0, 200), 6: (0, 262)}.get(
            i, (0, DAYS)
        )
        for day in range(start_day, end_day):
            if rng.random() < 0.03 or (i == 1 and 100 <= day < 130):
                continue
            close = closes[day] / (4 if i == 2 and day >= 150 else 1)
            activity = 8 if rng.random() < 0.02 else rng.uniform(0.5, 1.5)
            price_range = {
                "high": round(close * (1 + activity / 100), 4),
                "low": round(close * 0.99, 4),
            }
            rows.append(
                bar(ticker, day, close, volume=int(1000 * activity), **price_range)
            )
    return rows


def _make_identical_stock_rows() -> list[dict]:
    """Build identical price histories for several tickers.

    Using few distinct prices and timestamps makes ties and exact boundary values common.
    """
    rng = np.random.default_rng(9)
    prices = (2.4, 3.0, 3.2, 4.0, 4.0, 4.0, 5.0, 6.0)
    rows = [
        bar(
            None,
            day,
            rng.choice(prices),
            high=rng.choice(prices),
            volume=rng.choice([0, 1, 1, 1, 30, None]),
            ingested_at=evening(weekday(day + 90 * rng.integers(2))),
        )
        for day in range(220, 330)
        for _ in range(3)
    ]
    return [{**row, "ticker": ticker} for ticker in IDENTICAL_TICKERS for row in rows]


def _make_revisions(ticker: str) -> list[dict]:
    """Build late-arriving rows for a ticker: corrections, ties, spelling variants, invalid rows."""
    revised_at = evening(weekday(DAYS - 3))
    return [
        bar(ticker, 20, 90.5, ingested_at=revised_at),
        bar(
            f"\t{ticker.lower()}\u00a0",
            21,
            91.5,
            ingested_at=revised_at,
            company_name="\u2003Zürich ",
        ),
        *[
            bar(ticker, 22, price, ingested_at=revised_at)
            for price in (92.0, 93.0, 93.0)
        ],
        bar(ticker, 23, 94.0, ingested_at=revised_at, volume=None),
        bar(
            ticker, 23, 94.0, ingested_at=revised_at, company_name=None, index_name=None
        ),
        bar(ticker, 23, 94.0, ingested_at=revised_at, company_name="x" * 1500),
        bar(ticker, 24, 95.0, ingested_at=revised_at, high=90.0, low=99.0, volume=-5),
        bar(ticker, 25, 95.0, ingested_at=revised_at, low=-1.0, volume=None),
        bar(ticker, 26, 9500.0, ingested_at=revised_at),
        bar(ticker, 27, 95.0, ingested_at=revised_at, high=1e30),
        bar(ticker, 28, 95.0, date=None),
        bar(None, 29, 95.0),
        *[
            bar(ticker, 30 + i, 96.0, ingested_at=revised_at, **{column: value})
            for column in ("open", "high", "low", "close")
            for i, value in enumerate(_BAD_PRICES)
        ],
    ]


def _make_stock_rows() -> list[dict]:
    polled_rows = [
        bar(
            HOT_TICKER,
            day,
            50 + poll % 97,
            ingested_at=evening(weekday(day)) - timedelta(0, poll),
        )
        for day in (7, DAYS - 1)
        for poll in range(1, 2200)
    ]
    half_an_hour_later = evening(weekday(50)) + timedelta(minutes=30)
    return [
        *_make_regular_rows(),
        *_make_identical_stock_rows(),
        *_make_revisions(REGULAR[0]),
        *history(HOT_TICKER, random_walk(DAYS, seed=2)),
        *polled_rows,
        *history("ONE.X", [10]),
        *history("ROCKET.X", [0.01, 900], first_day=DAYS - 2),
        *history("FLAT.X", [7.25] * 280),
        *history(
            "HALT.X", [*random_walk(40, seed=3), *[80] * 5, 81, *[82] * 4, *[83] * 6]
        ),
        *history(
            "TIES.X", [10 + step % 3 / 20000 for step in range(100)], first_day=250
        ),
        *history("^HOMEX", random_walk(64, seed=4), first_day=370),
        *history(" ", random_walk(22, seed=5)),
        bar("EDGE.X", 50, 5, ingested_at=half_an_hour_later),
        bar("EDGE.X", 51, 6, ingested_at=half_an_hour_later + timedelta(0, 1800, 1)),
    ]


def _make_index_rows() -> list[dict]:
    home_rows = history("^HOMEX", random_walk(DAYS - 2, seed=6))
    world_rows = history("^WRLDX", random_walk(400, seed=7))
    return [
        *[row for day, row in enumerate(home_rows) if day % 40 != 39],
        *[row for day, row in enumerate(world_rows) if day > 4 and day % 25],
        *_make_revisions("^HOMEX"),
        bar("^HOMEX", 0, 55.0),
        *history("^SMALL", random_walk(30, seed=8), first_day=250),
    ]


def _make_companies() -> list[dict]:
    countries = ["North"] * 12 + ["South"] * 5
    entries = [
        *[
            (
                REGULAR[i],
                f"Company {i}",
                SECTORS[i % 3],
                f"Trade {i % 6}",
                country,
                "EUR",
            )
            for i, country in enumerate(countries)
        ],
        (REGULAR[0], "Company 0", "Energy", "Trade 0", "North", "EUR"),
        (REGULAR[1], None, "Banks", None, None, None),
        (REGULAR[2], 'A, "quoted" name', None, "Trade 0", "East", "EUR"),
        (REGULAR[-1].lower(), "Misspelled", "Retail", "Trade 5", "South", "EUR"),
        *[
            (ticker, "Twin", "Energy", "Trade 0", "North", "EUR")
            for ticker in IDENTICAL_TICKERS
        ],
        ("FLAT.X", "Flat", "Energy", "All", "North", "EUR"),
        ("TIES.X", "Ties", "Unknown", None, "Island", "EUR"),
        ("HALT.X", "Halt", None, None, "North", None),
        ("ONE.X", "One", "Health", "Trade 1", "North", "EUR"),
        ("GONE.X", "Gone", "Health", "Trade 1", "North", "EUR"),
        (None, "Nameless", "Health", "Trade 1", "North", "EUR"),
    ]
    return [dict(zip(SECTOR_COLUMNS, entry, strict=True)) for entry in entries]


def _make_csv_lines() -> list[dict]:
    lines = [
        ",".join(SECTOR_COLUMNS),
        *["A.X,Alpha,Energy,Oil,North,EUR"] * 2,
        '" b.x ","Beta, ""B"" Ltd",Health,"",Süd,',
        ",,,,,",
        "",
        " ",
        "C.X;Gamma;Retail;Food;North;EUR",
        "D.X,Delta,Retail,Food,North",
        "E.X,Epsilon,Retail,Food,North,EUR,extra",
        'F.X,"Open quote,Retail,Food,North,EUR',
        'G.X,Stray " quote,Retail,Food,North,EUR',
        'H.X,"' + 'long, ""name"" ' * 2000 + '",Retail,Food,North,EUR',
    ]
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name in ("north.csv", "south.csv")
        for line_no, line in enumerate(lines, 1)
    ]


def _make_vendor_rows(symbols: list[str], whole_history_of: str) -> list[dict]:
    first_symbol = symbols[0]
    monday = evening(weekday(DAYS))
    friday = evening(weekday(DAYS + 4))
    return [
        *[
            vendor_bar(
                symbol,
                day,
                100 + day % 7,
                fetched_at=max(monday, evening(weekday(day))),
            )
            for symbol in symbols
            for day in (*range(95, 135), *range(DAYS - 5, DAYS + 11))
        ],
        *[
            vendor_bar(whole_history_of, day, 20, fetched_at=friday)
            for day in range(-90, DAYS + 3)
        ],
        *[
            vendor_bar(first_symbol, DAYS + 1, 101, close=price)
            for price in _BAD_PRICES
        ],
        *[vendor_bar(first_symbol, DAYS + 2, 102)] * 3,
        vendor_bar(first_symbol, DAYS, 99, fetched_at=friday, volume=None),
        *[
            vendor_bar(symbol, DAYS, 1)
            for symbol in (None, "", f" {first_symbol}", "UNTRACKED.X")
        ],
        *[
            vendor_bar(first_symbol, DAYS + 3, 103, bar_time=raw_time)
            for raw_time in (
                None,
                "",
                "soon",
                "2025-02-30 00:00",
                "2025-9-4",
                "2025-09-04T23:00-11",
            )
        ],
    ]


def _make_actions() -> list[dict]:
    dividend_ticker = REGULAR[1]
    split_ticker = REGULAR[2]
    revised_at = evening(weekday(DAYS))
    return [
        action(split_ticker, 150, "split", 40.0),
        *[action(split_ticker, 150, "split", 4.0, fetched_at=revised_at)] * 2,
        action(split_ticker, 150, "dividend", 0.5),
        action(split_ticker, DAYS + 20, "split", 0.2),
        *[
            action(dividend_ticker, day, "dividend", 1.25)
            for day in (-10, 0, 105, 110, 300)
        ],
        action(dividend_ticker, 0, "dividend", 0.75, ex_date=date(2024, 3, 3)),
        *[
            action(dividend_ticker, 300, "dividend", amount, fetched_at=revised_at)
            for amount in _BAD_PRICES
        ],
        action(dividend_ticker.lower(), 200, "split", 2.0),
        action(dividend_ticker, 200, "spinoff", 2.0),
        action(dividend_ticker, 200, None, 2.0),
        action(dividend_ticker, 200, "split", 2.0, ex_date=None),
        action(None, 200, "split", 2.0),
        action("GONE.X", 200, "split", 2.0),
    ]


def _make_responses() -> list[dict]:
    def make_body(*bars) -> str:
        return json.dumps({"interval": "daily", "bars": bars})

    def make_quote(day: int, close, **overrides) -> dict:
        return {
            "day": str(weekday(day)),
            "open": "1.5",
            "close": close,
            "volume": "10",
            **overrides,
        }

    valid_body = make_body(
        make_quote(22, "93.0000"),
        make_quote(21, "91.55"),
        make_quote(20, "9050"),
        make_quote(900, "1"),
    )
    edge_case_quotes = [
        make_quote(day, raw_value, volume=raw_value)
        for day, raw_value in enumerate(
            ("n/a", "", None, "NaN", "Infinity", "-2.5", "0", "1d", "7.")
        )
    ]
    attempts_by_ticker = {
        REGULAR[0]: [(429, '{"error":"slow down"}'), (None, None), (200, valid_body)],
        f" {REGULAR[0].lower()}": [
            (200, make_body(make_quote(22, "94"), make_quote(22, "92")))
        ],
        REGULAR[1]: [
            (
                200,
                make_body(*edge_case_quotes, {"day": "2024-02-30"}, {}, {"day": None}),
            )
        ],
        REGULAR[2]: [(200, make_body()), (503, valid_body)],
        REGULAR[7]: [
            (200, make_body(make_quote(22, 41.5), json.dumps(make_quote(21, "41.5"))))
        ],
        REGULAR[3]: [
            (200, valid_body[:-5]),
            (200, "<html>Busy</html>"),
            (200, valid_body + " extra"),
        ],
        REGULAR[4]: [(200, '{"bars":"none"}'), (200, f"[{valid_body}]"), (None, None)],
        REGULAR[5]: [(200, ""), (200, '{"bars":null}'), (200, None)],
    }
    rows = [
        {
            "ticker": ticker,
            "run_date": weekday(day),
            "attempt": attempt,
            "requested_at": evening(weekday(day)) + timedelta(seconds=attempt),
            "http_status": status,
            "body": body,
        }
        for day in (DAYS - 6, DAYS - 1, DAYS - 1)
        for ticker, attempts in attempts_by_ticker.items()
        for attempt, (status, body) in enumerate(attempts, 1)
    ]
    return [{"response_id": response_id, **row} for response_id, row in enumerate(rows)]


def _make_rates() -> list[dict]:
    """Build a EUR rate series that starts late, turns negative and has a three-month gap."""

    def make_rate(
        day: int, rate_pct, currency: str | None = "EUR", lag_days: int = 1
    ) -> dict:
        dates = {"date": weekday(day), "fetched_at": evening(weekday(day + lag_days))}
        return {"currency": currency, "rate_pct": rate_pct, **dates}

    return [
        *[
            make_rate(day, 3 - day / 100)
            for day in range(10, DAYS)
            if not 200 <= day < 260
        ],
        *[
            make_rate(20, invalid_rate, lag_days=2)
            for invalid_rate in (None, math.nan, math.inf)
        ],
        *[
            make_rate(30, 9.0, "\teur ", lag_days=5),
            make_rate(40, 8.0),
            make_rate(50, 7.0, None),
            make_rate(60, 6.0, "X"),
        ],
        {**make_rate(70, 5.0), "date": None},
    ]
