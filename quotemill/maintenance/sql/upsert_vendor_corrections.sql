-- needs: bars, offered_stock_bars
WITH batch AS (
    SELECT DISTINCT ON (1, 2)
        upper(regexp_replace(ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS ticker,
        date, open, high, low, close, volume, fetched_at AS updated_at
    FROM offered_stock_bars
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
        AND open > 0 AND close > 0
    ORDER BY 1, 2, fetched_at DESC, close DESC, open DESC, high DESC, low DESC,
        volume DESC NULLS LAST
),
changes AS (
    SELECT batch.*, if(bars.close IS NULL, 'inserted', 'updated') AS change_type
    FROM batch
    LEFT JOIN bars USING (ticker, date)
    WHERE bars.close IS NULL OR updated_at > ingested_at AND (
        batch.open <> bars.open OR batch.high <> bars.high OR batch.low <> bars.low
        OR batch.close <> bars.close OR batch.volume IS DISTINCT FROM bars.volume
    )
)
SELECT * FROM changes
UNION ALL
SELECT ticker, date, open, high, low, close, volume, ingested_at, 'kept'
FROM bars
ANTI JOIN changes USING (ticker, date)
