-- needs: bars, missing_trading_days
WITH wanted AS (
    SELECT
        ticker AS symbol,
        upper(regexp_replace(ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS ticker
    FROM tracked_stocks
),
windows (symbol, reason, first_day, last_day) AS (
    SELECT symbol, 'history', NULL, min(date) - 1
    FROM wanted LEFT JOIN bars USING (ticker) GROUP BY 1
    UNION ALL
    SELECT symbol, 'new_days', max(date) + 1, NULL FROM wanted JOIN bars USING (ticker) GROUP BY 1
    UNION ALL
    SELECT symbol, 'gap', gap_start, gap_end FROM wanted JOIN missing_trading_days USING (ticker)
)
SELECT
    symbol, reason,
    greatest(first_day, DATE '2025-09-12' - 730) AS start_date,
    least(last_day, DATE '2025-09-12') + 1 AS end_date
FROM windows
WHERE start_date < end_date
