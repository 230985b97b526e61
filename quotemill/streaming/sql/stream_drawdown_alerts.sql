-- needs: rolling_metrics
SELECT ticker, date, close_price, high_52w, drawdown_from_52w_high_pct AS drawdown_pct
FROM rolling_metrics
QUALIFY drawdown_pct < -20
    AND lag(drawdown_pct, 1, 0) OVER (PARTITION BY ticker ORDER BY date) >= -20
