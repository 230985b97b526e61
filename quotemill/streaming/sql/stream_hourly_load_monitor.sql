-- needs: all_raw_rows
SELECT
    to_timestamp(epoch(date_trunc('hour', utc_time))) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (NOT is_sound) AS rejected_rows,
    count(*) FILTER (ticker IS NULL OR date IS NULL) AS keyless_rows,
    count(*) FILTER (date < utc_time::DATE) AS late_rows,
    max(date) AS max_date
FROM all_raw_rows
WHERE table_name = 'raw_daily_prices'
GROUP BY window_start
