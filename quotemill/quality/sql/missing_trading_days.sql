-- needs: bars, index_bars
WITH steps AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS since, date AS until
    FROM bars
)
SELECT
    steps.ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM steps
JOIN index_bars ON date > since AND date < until
WHERE index_bars.ticker = '^HOMEX'
GROUP BY steps.ticker, since
