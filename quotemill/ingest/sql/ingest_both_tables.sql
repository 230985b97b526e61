-- needs: load_daily_prices, load_benchmark_prices
WITH rows_by_run AS (
    SELECT 'raw_daily_prices' AS table_name, 0 AS added_by, ticker, date FROM raw_daily_prices
    UNION ALL SELECT 'raw_daily_prices', 1, ticker, date FROM load_daily_prices
    UNION ALL SELECT 'raw_benchmark_prices', 0, ticker, date FROM raw_benchmark_prices
    UNION ALL SELECT 'raw_benchmark_prices', 1, ticker, date FROM load_benchmark_prices
),
loads (run_number, table_name) AS (
    VALUES
        (1, 'raw_daily_prices'), (1, 'raw_benchmark_prices'),
        (2, 'raw_daily_prices'), (2, 'raw_benchmark_prices')
),
counted AS (
    SELECT
        run_number,
        table_name,
        coalesce(max(date) FILTER (added_by < run_number) + 1, DATE '2025-09-12' - 730)
            AS start_date,
        DATE '2025-09-13' AS end_date,
        count(*) FILTER (added_by = run_number) AS rows_loaded,
        count(DISTINCT ticker) FILTER (added_by = run_number) AS tickers_loaded,
        count(added_by) AS rows_after
    FROM loads
    LEFT JOIN rows_by_run USING (table_name)
    GROUP BY run_number, table_name
)
SELECT
    run_number, table_name, start_date, end_date,
    CASE
        WHEN start_date >= end_date THEN 'up_to_date'
        WHEN rows_loaded = 0 THEN 'no_data'
        ELSE 'loaded'
    END AS status,
    rows_loaded, tickers_loaded, rows_after
FROM counted
