-- needs: bars
SELECT
    ticker,
    max(date) AS last_date,
    max(ingested_at) AS last_ingested_at,
    CASE
        WHEN last_ingested_at IS NULL THEN 'never_loaded'
        WHEN last_ingested_at < TIMESTAMPTZ '2025-08-24 12:00:00+00' THEN 'error'
        WHEN last_ingested_at < TIMESTAMPTZ '2025-08-28 12:00:00+00' THEN 'warn'
        ELSE 'pass'
    END AS status
FROM tracked_stocks
LEFT JOIN bars USING (ticker)
GROUP BY ticker
