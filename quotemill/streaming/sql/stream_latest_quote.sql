-- needs: bars, daily_returns
SELECT DISTINCT ON (ticker)
    ticker, date, close AS close_price, prev_close_price, daily_return_pct, ingested_at
FROM bars
LEFT JOIN daily_returns USING (ticker, date)
ORDER BY ticker, date DESC
