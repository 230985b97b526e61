-- needs: all_raw_rows
WITH numbered AS (
    SELECT
        *,
        utc_time::DATE AS load_day,
        CASE WHEN ticker IS NOT NULL AND date IS NOT NULL THEN
            row_number() OVER (PARTITION BY table_name, ticker, date ORDER BY ingested_at)
        END AS arrival_no
    FROM all_raw_rows
)
SELECT
    table_name, load_day,
    count(*) AS row_count,
    count(DISTINCT ticker) AS ticker_count,
    min(date) AS min_date,
    max(date) AS max_date,
    count(*) FILTER (arrival_no = 1) AS new_keys,
    count(*) FILTER (arrival_no > 1) AS repeat_rows,
    count(*) FILTER (date < load_day) AS late_rows
FROM numbered
GROUP BY table_name, load_day
