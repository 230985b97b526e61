-- needs: bars
WITH bases AS (
    SELECT
        ticker,
        arg_max(close, date) AS current_close,
        arg_max(nanos, date) AS latest,
        list(nanos ORDER BY date DESC)[22] AS month,
        list(nanos ORDER BY date DESC)[64] AS quarter,
        arg_min(nanos, date) FILTER (year(date) = 2025) AS ytd
    FROM bars
    GROUP BY ticker
)
SELECT
    ticker,
    current_close,
    (20000 * (latest - month) + sign(latest - month) * month) // (2 * month) / 1e2
        AS return_1m_pct,
    (20000 * (latest - quarter) + sign(latest - quarter) * quarter) // (2 * quarter) / 1e2
        AS return_3m_pct,
    (20000 * (latest - ytd) + sign(latest - ytd) * ytd) // (2 * ytd) / 1e2 AS return_ytd_pct
FROM bases
