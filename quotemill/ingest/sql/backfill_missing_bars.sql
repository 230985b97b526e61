-- needs: offered_stock_bars, bars
SELECT DISTINCT ON (ticker, date)
    * EXCLUDE (fetched_at), TIMESTAMPTZ '2025-09-12 17:00:00+00' AS ingested_at
FROM offered_stock_bars AS offered
WHERE date BETWEEN DATE '2025-09-12' - 730 AND (SELECT max(date) FROM raw_daily_prices)
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND close > 0
    AND NOT EXISTS (
        SELECT 1
        FROM bars
        WHERE bars.date = offered.date AND bars.ticker
            = upper(regexp_replace(offered.ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    )
ORDER BY ticker, date, fetched_at DESC, close DESC, open DESC, high DESC, low DESC,
    volume DESC NULLS LAST
