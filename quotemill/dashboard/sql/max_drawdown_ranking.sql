-- needs: rolling_metrics
SELECT
    ticker,
    min(drawdown_from_52w_high_pct) AS max_drawdown_pct,
    first(date ORDER BY drawdown_from_52w_high_pct, date) AS worst_date,
    arg_max(drawdown_from_52w_high_pct, date) AS current_drawdown_pct,
    rank() OVER (ORDER BY min(drawdown_from_52w_high_pct)) AS drawdown_rank
FROM rolling_metrics
GROUP BY ticker
