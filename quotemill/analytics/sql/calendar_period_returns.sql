-- needs: bars
SELECT
    ticker,
    max(date) AS price_date,
    100 * (arg_max(close, date) / arg_max(close, date) FILTER (date <= DATE '2025-07-29') - 1)
        AS return_1m_pct,
    100 * (arg_max(close, date) / arg_max(close, date) FILTER (date <= DATE '2025-05-29') - 1)
        AS return_3m_pct,
    100 * (arg_max(close, date) / arg_max(close, date) FILTER (date <= DATE '2024-12-31') - 1)
        AS return_ytd_pct,
    100 * (arg_max(close, date) / arg_max(close, date) FILTER (date <= DATE '2024-08-29') - 1)
        AS return_1y_pct
FROM bars
WHERE date <= DATE '2025-08-29'
GROUP BY ticker
