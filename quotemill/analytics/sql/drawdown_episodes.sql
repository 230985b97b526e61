-- An episode is whatever lies between two consecutive bars at the all-time high.
-- needs: bars
WITH highs AS (
    SELECT ticker, date, close
    FROM bars
    QUALIFY close = max(close) OVER (PARTITION BY ticker ORDER BY date)
),
peaks AS (
    SELECT
        ticker,
        date AS peak_date,
        close AS peak_close,
        lead(date) OVER (PARTITION BY ticker ORDER BY date) AS recovery_date
    FROM highs
)
SELECT
    peaks.ticker, peak_date,
    first(date ORDER BY close, date) AS trough_date,
    recovery_date,
    count(*) AS bars,
    100 * (min(close) - peak_close) / peak_close AS depth_pct
FROM peaks
JOIN bars ON bars.ticker = peaks.ticker
    AND date > peak_date AND date < coalesce(recovery_date, DATE 'infinity')
GROUP BY peaks.ticker, peak_date, peak_close, recovery_date
