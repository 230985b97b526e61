-- needs: rolling_metrics
SELECT DISTINCT ON (ticker)
    ticker, date, volatility_30d, sma_30d, sma_90d, high_52w,
    drawdown_from_52w_high_pct AS drawdown_pct
FROM rolling_metrics
ORDER BY ticker, date DESC
