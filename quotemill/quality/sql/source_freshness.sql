WITH newest AS (
    SELECT 'raw_daily_prices' AS table_name, max(ingested_at) AS last_ingested_at
    FROM raw_daily_prices
    UNION ALL
    SELECT 'raw_benchmark_prices', max(ingested_at) FROM raw_benchmark_prices
),
checks AS (
    SELECT
        unnest(['2025-08-31 12:00:00+00', '2025-09-04 12:00:00+00'])::TIMESTAMPTZ AS checked_at, *
    FROM newest
)
SELECT
    *,
    (epoch_us(checked_at) - epoch_us(last_ingested_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 72 THEN 'pass' WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END
        AS status
FROM checks
