-- needs: all_raw_rows
SELECT
    table_name, ticker, date,
    count(*) AS row_count,
    count(DISTINCT close) AS distinct_closes,
    min(close) AS min_close,
    max(close) AS max_close,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM all_raw_rows
WHERE is_sound AND ticker IS NOT NULL AND date IS NOT NULL
GROUP BY table_name, ticker, date
HAVING row_count > 1
