-- The vendor's index rows that have a date and a tracked symbol.
SELECT
    try_cast(regexp_extract(bar_time, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
    ticker, index_name, open, high, low, close, volume, fetched_at
FROM vendor_index_bars
JOIN tracked_indices ON ticker = symbol
WHERE date IS NOT NULL
