"""Dashboard chart data in a common long format, built only from the daily and summary marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemill.dashboard.charts import (
    DEEP_DIVE_MEASURES,
    read_mart_for_ticker,
    build_volatility_heatmap,
)
from quotemill.layers.performance import STOCK_ROW


def build_chart_points(
    daily_mart: DataFrame, summary: DataFrame, ticker: str
) -> dict[str, DataFrame]:
    """Unpivot each chart's data to ``chart, row_type, ticker, date, measure, value``.

    Null values are retained. ``ticker`` selects the stock for the deep dive, ignoring case and
    surrounding whitespace.
    """
    stock_columns = {"row_type": lit(STOCK_ROW)}
    heatmap = build_volatility_heatmap(daily_mart).withColumns(
        {**stock_columns, "date": col("month_start")}
    )
    stocks = summary.withColumns({**stock_columns, "date": col("last_date")})
    chart_specs = {
        "performance": (daily_mart, ["normalized_price"]),
        "deep_dive": (read_mart_for_ticker(daily_mart, ticker), DEEP_DIVE_MEASURES),
        "heatmap": (heatmap, ["avg_volatility_30d"]),
        "scatter": (stocks, ["cagr_pct", "avg_volatility_30d"]),
        "drawdown": (stocks, ["max_drawdown_pct"]),
    }
    id_columns = ["row_type", "ticker", "date"]
    return {
        chart: df.unpivot(
            [lit(chart).alias("chart"), *id_columns], measures, "measure", "value"
        )
        for chart, (df, measures) in chart_specs.items()
    }
