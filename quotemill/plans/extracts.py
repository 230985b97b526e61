"""Dashboard extracts: small tables precomputed from the latest build so charts load quickly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, row_number

from quotemill.dashboard import charts, overview, points, rankings
from quotemill.layers.performance import STOCK_ROW
from quotemill.operators.series import ticker_window
from quotemill.warehouse import DAILY_MART, SUMMARY_MART, Warehouse

LAYER = "dashboard"


def publish_extracts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite every extract using stored metrics, without recomputing rolling windows."""
    stock_rows = warehouse.attach_table(*DAILY_MART).filter(
        col("row_type") == STOCK_ROW
    )
    # Offset by one because the mart starts at each stock's second bar.
    metrics = stock_rows.withColumn("bar_no", row_number().over(ticker_window()) + 1)
    summary = warehouse.snapshot(*SUMMARY_MART).read()
    extracts = {
        "kpi_tiles": overview.compute_headline_kpis(summary),
        "top_movers_by_day": rankings.get_top_movers(metrics),
        "period_return_ranking": rankings.rank_by_return(summary),
        "monthly_volatility_heatmap": charts.build_volatility_heatmap(metrics),
        "risk_return_scatter": overview.assign_risk_return_quadrants(summary),
        "max_drawdown_ranking": rankings.rank_by_drawdown(metrics),
        "sector_risk_rollup": overview.build_risk_rollup(summary),
    }
    return {
        name: warehouse.publish_table(LAYER, name, df) for name, df in extracts.items()
    }


def publish_charts(warehouse: Warehouse, ticker: str) -> dict[str, DataFrame]:
    """Overwrite each chart's data points, reading only the daily and summary marts."""
    marts = (warehouse.attach_table(*mart) for mart in (DAILY_MART, SUMMARY_MART))
    return {
        chart: warehouse.publish_table(LAYER, f"{chart}_chart", df)
        for chart, df in points.build_chart_points(*marts, ticker).items()
    }
