-- needs: stage_daily_prices, stage_benchmarks, stock_performance, risk_return_summary
WITH relations (relation, layer) AS (
    VALUES
        ('sectors', 'seed'),
        ('stage_daily_prices', 'staging'), ('stage_benchmarks', 'staging'),
        ('daily_returns', 'intermediate'), ('rolling_metrics', 'intermediate'),
        ('stock_performance', 'marts'), ('risk_return_summary', 'marts')
),
contents AS (
    SELECT 'sectors' AS owner, ticker, NULL::DATE AS date FROM sectors
    UNION ALL SELECT 'stage_daily_prices', ticker, date FROM stage_daily_prices
    UNION ALL SELECT 'stage_benchmarks', ticker, date FROM stage_benchmarks
    UNION ALL SELECT 'daily_returns', ticker, date FROM daily_returns
    UNION ALL SELECT 'rolling_metrics', ticker, date FROM rolling_metrics
    UNION ALL SELECT 'stock_performance', ticker, date FROM stock_performance
    UNION ALL SELECT 'risk_return_summary', ticker, NULL FROM risk_return_summary
)
SELECT
    relation, layer,
    count(owner) AS row_count,
    count(DISTINCT ticker) AS ticker_count,
    min(date) AS first_date,
    max(date) AS last_date
FROM relations
LEFT JOIN contents ON owner = relation
GROUP BY relation, layer
