-- needs: bars
WITH grouped AS (
    SELECT
        *,
        bar_no - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS other_bars_before,
        max(date) OVER (PARTITION BY ticker) AS latest_date
    FROM bars
)
SELECT
    ticker,
    min(date) AS start_date,
    max(date) AS end_date,
    count(*) AS bars,
    close AS close_price,
    count(*) FILTER (volume = 0) AS zero_volume_bars,
    bool_or(date = latest_date) AS ongoing
FROM grouped
GROUP BY ticker, close, other_bars_before
HAVING count(*) >= 5
