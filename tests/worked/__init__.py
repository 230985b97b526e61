"""Small synthetic test cases with results calculated by hand from each query's definition.

A query and its SQL equivalent can misinterpret the definition in the same way. These hard-coded
results provide an independent check.
"""

import math
from dataclasses import dataclass, field

SQRT_252 = math.sqrt(252)
LN_2 = 100 * math.log(2)


@dataclass(frozen=True)
class Case:
    """A test case: ``query`` on ``tables`` must return exactly ``expected`` for ``columns``."""

    query: str
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    options: dict = field(default_factory=dict)


def prices(*histories: list[dict], **other_tables: list[dict]) -> dict[str, list[dict]]:
    return {
        "raw_daily_prices": [row for rows in histories for row in rows],
        **other_tables,
    }


def listed(**sectors: str | None) -> list[dict]:
    return [{"ticker": ticker, "sector": sector} for ticker, sector in sectors.items()]
