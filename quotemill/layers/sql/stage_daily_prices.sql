-- needs: stock_rows
SELECT
    date, ticker, company_name,
    open::DECIMAL(38, 9) AS open_price,
    high::DECIMAL(38, 9) AS high_price,
    low::DECIMAL(38, 9) AS low_price,
    close::DECIMAL(38, 9) AS close_price,
    volume, ingested_at
FROM stock_rows
WHERE is_sound AND greatest(open, abs(high), abs(low), close) < 1e29
