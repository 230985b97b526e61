-- The correlation of every two stocks of a country that share enough days and both move on them.
-- needs: unrounded_returns, classifications
WITH classified AS (SELECT * FROM unrounded_returns JOIN classifications USING (ticker))
SELECT
    own.ticker,
    other.ticker AS peer_ticker,
    own.sector = other.sector AS same_sector,
    count(*) AS shared_days,
    corr(own.log_return, other.log_return) AS correlation
FROM classified AS own
JOIN classified AS other USING (country, date)
WHERE own.ticker <> other.ticker
GROUP BY ALL
HAVING shared_days >= 60
    AND min(own.log_return) < max(own.log_return) AND min(other.log_return) < max(other.log_return)
