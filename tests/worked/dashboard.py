from datetime import date

from tests.rows import bar, history
from tests.worked import listed, prices


def make_one_year_history(
    ticker: str, middle_close: float, last_close: float
) -> list[dict]:
    """Build three bars starting at 100 and spanning 365 days, so CAGR equals the price return."""
    return [
        bar(ticker, 0, 100),
        bar(ticker, 100, middle_close),
        bar(ticker, 261, last_close),
    ]


# CAGRs are 21%, 0%, 0% and -19%. Only WILD has two distinct log returns (+/-69.3147), giving an
# annualized volatility of 69.3147 * sqrt(2) * sqrt(252).
EXTREME_VOLATILITY = 1556.1112
FOUR_STOCK_PRICES = prices(
    make_one_year_history("UP", 110, 121),
    make_one_year_history("WILD", 200, 100),
    make_one_year_history("FLAT", 100, 100),
    make_one_year_history("DOWN", 90, 81),
    sectors=listed(UP="Energy", WILD="Energy", FLAT="Energy"),
)

FLAT_MONTH_BARS = [
    bar("A", i, 100, high=101.0, volume=None if i == 3 else 100) for i in range(30)
]
