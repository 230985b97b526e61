-- needs: stock_performance, risk_return_summary, ticker_deep_dive, monthly_volatility_heatmap
SELECT
    'performance' AS chart, row_type, ticker, date,
    'normalized_price' AS measure, normalized_price AS value
FROM stock_performance
UNION ALL
SELECT 'deep_dive', 'stock', 'VELQ.ZQ', date, measure, value
FROM ticker_deep_dive UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (date))))
UNION ALL
SELECT 'heatmap', 'stock', ticker, month_start, 'avg_volatility_30d', avg_volatility_30d
FROM monthly_volatility_heatmap
UNION ALL
SELECT
    if(measure = 'max_drawdown_pct', 'drawdown', 'scatter'), 'stock', ticker, last_date,
    measure, value
FROM risk_return_summary
    UNPIVOT INCLUDE NULLS (value FOR measure IN (cagr_pct, avg_volatility_30d, max_drawdown_pct))
