-- needs: offered_stock_bars
SELECT * EXCLUDE (fetched_at), TIMESTAMPTZ '2025-09-12 17:00:00+00' AS ingested_at
FROM offered_stock_bars
WHERE date BETWEEN DATE '2025-09-12' - 730 AND DATE '2025-09-12'
