-- needs: rolling_metrics
SELECT
    ticker,
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS readings,
    avg(volatility_30d) AS avg_volatility_30d
FROM rolling_metrics
WHERE volatility_30d IS NOT NULL
GROUP BY ticker, month_start
