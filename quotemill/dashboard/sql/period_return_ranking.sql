-- needs: period_returns, classifications, bars
WITH returns AS (
    SELECT
        unnest(['1m', '3m', 'ytd']) AS period,
        ticker, sector,
        unnest([return_1m_pct, return_3m_pct, return_ytd_pct]) AS return_pct
    FROM period_returns
    LEFT JOIN classifications USING (ticker)
    WHERE ticker IN (SELECT ticker FROM bars WHERE bar_no = 2)
)
SELECT
    *,
    rank() OVER (PARTITION BY period ORDER BY return_pct DESC) AS overall_rank,
    rank() OVER (PARTITION BY period, sector ORDER BY return_pct DESC) AS sector_rank
FROM returns
WHERE return_pct IS NOT NULL
