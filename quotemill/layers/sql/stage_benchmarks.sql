-- needs: index_rows
SELECT
    date, ticker, index_name,
    try_cast(open AS DECIMAL(38, 9)) AS open_price,
    try_cast(high AS DECIMAL(38, 9)) AS high_price,
    try_cast(low AS DECIMAL(38, 9)) AS low_price,
    close::DECIMAL(38, 9) AS close_price,
    volume, ingested_at
FROM index_rows
WHERE is_sound AND close < 1e29
