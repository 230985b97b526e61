-- needs: unrounded_returns, classifications
SELECT
    sector, date,
    count(*) AS members,
    avg(log_return) AS mean_log_return_pct,
    100 * exp(sum(avg(log_return)) OVER (PARTITION BY sector ORDER BY date) / 100) AS index_level
FROM unrounded_returns
JOIN classifications USING (ticker)
WHERE sector IS NOT NULL
GROUP BY sector, date
