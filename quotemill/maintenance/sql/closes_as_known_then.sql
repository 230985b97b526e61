-- needs: bars, stock_rows
WITH known_then AS (
    SELECT DISTINCT ON (ticker, date) ticker, date, close AS close_then
    FROM stock_rows
    WHERE is_sound AND ingested_at < TIMESTAMPTZ '2025-03-03 00:00:00+00'
    ORDER BY ticker, date, ingested_at DESC, close DESC
)
SELECT
    ticker, date, close_then,
    close AS close_now,
    if(close_then IS NULL, 'late', if(close_then = close, 'same', 'corrected')) AS change_type,
    100 * (close - close_then) / close_then AS change_pct
FROM bars
LEFT JOIN known_then USING (ticker, date)
WHERE date < DATE '2025-03-03'
