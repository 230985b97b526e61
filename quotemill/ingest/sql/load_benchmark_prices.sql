-- needs: offered_index_bars
SELECT * EXCLUDE (fetched_at), TIMESTAMPTZ '2025-09-12 17:00:00+00' AS ingested_at
FROM offered_index_bars
WHERE date >= (SELECT coalesce(max(date) + 1, DATE '2025-09-12' - 730) FROM raw_benchmark_prices)
    AND date <= DATE '2025-09-12'
