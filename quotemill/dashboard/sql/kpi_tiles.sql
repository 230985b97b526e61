-- needs: risk_return_summary
SELECT
    count(*) AS stocks,
    max(last_date) AS latest_date,
    count(*) FILTER (return_ytd_pct > 0) AS ytd_gainers,
    count(*) FILTER (return_ytd_pct < 0) AS ytd_losers,
    median(return_ytd_pct) AS median_ytd_pct,
    first(ticker ORDER BY return_ytd_pct DESC, ticker) FILTER (return_ytd_pct IS NOT NULL)
        AS best_ytd_ticker,
    first(ticker ORDER BY return_ytd_pct, ticker) FILTER (return_ytd_pct IS NOT NULL)
        AS worst_ytd_ticker,
    avg(current_volatility_30d) AS avg_current_volatility,
    min(max_drawdown_pct) AS worst_drawdown_pct
FROM risk_return_summary
