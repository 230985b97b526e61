-- needs: country_pairs, bars, classifications
WITH RECURSIVE members AS (
    SELECT DISTINCT ticker, country
    FROM bars
    JOIN classifications USING (ticker)
    WHERE country IS NOT NULL
),
edges AS MATERIALIZED (SELECT ticker, peer_ticker FROM country_pairs WHERE correlation >= 0.7),
reachable AS (
    SELECT ticker, ticker AS reached FROM members
    UNION
    SELECT reachable.ticker, peer_ticker FROM reachable JOIN edges ON edges.ticker = reached
)
SELECT
    ticker, country,
    min(reached) AS cluster_id,
    count(*) AS cluster_size,
    (SELECT count(*) FROM edges WHERE edges.ticker = members.ticker) AS links
FROM members
JOIN reachable USING (ticker)
GROUP BY members.ticker, country
