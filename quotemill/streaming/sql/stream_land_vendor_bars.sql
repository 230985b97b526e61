-- needs: offered_stock_bars
SELECT * RENAME (fetched_at AS ingested_at) FROM offered_stock_bars
