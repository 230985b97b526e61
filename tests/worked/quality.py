import json
import math
from datetime import timedelta

from tests.rows import evening, history
from tests.rows import weekday as day

STOCKS = "raw_daily_prices"
INDICES = "raw_benchmark_prices"


def ingested_on(day_index: int) -> dict:
    return {"ingested_at": evening(day(day_index))}


def build_api_responses(
    *attempts: tuple[str, int, int | None, list | None]
) -> list[dict]:
    """Build API response rows in request order from (ticker, attempt, status, bars) tuples."""
    return [
        {
            "response_id": index,
            "ticker": ticker,
            "run_date": day(9),
            "attempt": attempt,
            "requested_at": evening(day(9)) + timedelta(seconds=index),
            "http_status": status,
            "body": json.dumps({"bars": bars}),
        }
        for index, (ticker, attempt, status, bars) in enumerate(attempts)
    ]


def quote(day_index: int, close) -> dict:
    return {"day": str(day(day_index)), "close": close}
