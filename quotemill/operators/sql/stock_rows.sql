-- Every raw stock row with cleaned text, and whether its prices are sound.
SELECT
    * REPLACE (
        upper(regexp_replace(ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS ticker,
        regexp_replace(company_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS company_name
    ),
    (
        isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
        AND open > 0 AND close > 0
    ) IS TRUE AS is_sound
FROM raw_daily_prices
