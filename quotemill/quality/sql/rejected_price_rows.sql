WITH raw_rows AS (
    SELECT
        'raw_daily_prices' AS table_name,
        [open, high, low, close] AS checked,
        * RENAME (company_name AS name)
    FROM raw_daily_prices
    UNION ALL
    SELECT 'raw_benchmark_prices', [close], * FROM raw_benchmark_prices
)
SELECT
    table_name,
    CASE
        WHEN list_count(checked) < len(checked) THEN 'missing_price'
        WHEN list_bool_or([isnan(price) OR abs(price) >= 1e29 FOR price IN checked])
            THEN 'not_a_number'
        WHEN close <= 0 THEN 'close_not_positive'
        WHEN open <= 0 AND table_name = 'raw_daily_prices' THEN 'open_not_positive'
    END AS reason,
    date, ticker, name, open, high, low, close, volume, ingested_at
FROM raw_rows
WHERE reason IS NOT NULL
