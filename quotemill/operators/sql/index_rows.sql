-- Every raw index row with cleaned text, and whether its close is sound.
SELECT
    * REPLACE (
        upper(regexp_replace(ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS ticker,
        regexp_replace(index_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS index_name,
        if(isfinite(open), open, NULL) AS open,
        if(isfinite(high), high, NULL) AS high,
        if(isfinite(low), low, NULL) AS low
    ),
    (isfinite(close) AND close > 0) IS TRUE AS is_sound
FROM raw_benchmark_prices
