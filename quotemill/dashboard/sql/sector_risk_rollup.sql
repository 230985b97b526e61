-- needs: risk_return_summary
WITH stocks AS (
    SELECT *, coalesce(sector, 'Unknown') AS of_sector, coalesce(industry, 'Unknown') AS of_industry
    FROM risk_return_summary
)
SELECT
    CASE grouping(of_sector, of_industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market'
        END AS level,
    coalesce(of_sector, 'All') AS sector,
    coalesce(of_industry, 'All') AS industry,
    count(*) AS stocks,
    median(cagr_pct) AS median_cagr_pct,
    median(avg_volatility_30d) AS median_volatility_30d,
    min(max_drawdown_pct) AS worst_drawdown_pct,
    first(ticker ORDER BY avg_volatility_30d DESC, ticker) FILTER (avg_volatility_30d IS NOT NULL)
        AS riskiest_ticker
FROM stocks
GROUP BY ROLLUP (of_sector, of_industry)
HAVING count(*) > 0
