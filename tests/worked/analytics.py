import math
from datetime import date

from tests.rows import action, evening, history
from tests.rows import weekday as day
from tests.worked import prices

# A 4-for-1 split on the second bar, reported twice, and a dividend on the third.
ACTIONS = [
    action("A", 0, "dividend", 9.0),
    action("A", 1, "split", 3.0, fetched_at=evening(day(0))),
    action("A", 1, "split", 4.0),
    action("A", 2, "dividend", 5.0),
    action("A", 9, "split", 2.0),
]
SPLIT_STOCK = prices(history("A", [100, 25, 25]), vendor_actions=ACTIONS)


def make_oscillating_history(
    ticker: str, high: float, *later_closes: float
) -> list[dict]:
    """Build bars alternating between ``high`` and 100 through February 2024, then ``later_closes``."""
    return history(ticker, [high, 100] * 22 + list(later_closes))
