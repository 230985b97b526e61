-- The rows of both raw tables, with the UTC time of their arrival.
-- needs: stock_rows, index_rows
SELECT *, make_timestamp(epoch_us(ingested_at)) AS utc_time
FROM (
    SELECT 'raw_daily_prices' AS table_name, * FROM stock_rows
    UNION ALL BY NAME
    SELECT 'raw_benchmark_prices' AS table_name, * FROM index_rows
)
