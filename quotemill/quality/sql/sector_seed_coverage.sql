-- needs: bars
WITH counted AS (
    SELECT
        ticker,
        count(*) - count(date) AS seed_rows,
        count(date) AS price_days,
        count(DISTINCT sector) AS named_sectors
    FROM (SELECT ticker, date FROM bars UNION ALL BY NAME SELECT ticker, sector FROM sectors)
    WHERE ticker IS NOT NULL
    GROUP BY ticker
)
SELECT ticker, problem, seed_rows, price_days
FROM (
    SELECT
        *,
        unnest([
            if(seed_rows = 0, 'unlisted', NULL),
            if(price_days = 0, 'unpriced', NULL),
            if(seed_rows > 1, 'repeated', NULL),
            if(named_sectors > 1, 'conflicting', NULL),
            if(seed_rows > 0 AND named_sectors = 0, 'no_sector', NULL)
        ]) AS problem
    FROM counted
)
WHERE problem IS NOT NULL
