-- needs: country_pairs
SELECT
    ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer_ticker)
        ::INTEGER AS place,
    peer_ticker, shared_days, correlation
FROM country_pairs
WHERE same_sector
QUALIFY place <= 3
