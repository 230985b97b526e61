-- needs: all_raw_rows
WITH marked AS (
    SELECT
        *,
        utc_time - lag(utc_time) OVER (PARTITION BY table_name ORDER BY utc_time)
            > INTERVAL 30 MINUTE AS starts_run
    FROM all_raw_rows
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY table_name ORDER BY utc_time) AS run
    FROM marked
)
SELECT
    table_name,
    min(ingested_at) AS started_at,
    max(ingested_at) AS ended_at,
    count(*) AS row_count,
    min(date) AS min_date,
    max(date) AS max_date
FROM numbered
GROUP BY table_name, run
