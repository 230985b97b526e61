-- needs: quoted_bars
SELECT DISTINCT ON (ticker, date) ticker, date, open, high, low, close, volume, response_id
FROM quoted_bars
ORDER BY ticker, date, requested_at DESC, response_id DESC, place DESC
