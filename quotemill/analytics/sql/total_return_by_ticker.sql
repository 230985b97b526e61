-- needs: bars, actions
WITH per_bar AS (
    SELECT
        bars.ticker, date,
        sum(amount) FILTER (kind = 'dividend') AS cash,
        product(amount) FILTER (kind = 'split') AS shares,
        count(*) FILTER (kind = 'dividend') AS dividends,
        count(*) FILTER (kind = 'split') AS splits
    FROM actions
    ASOF JOIN bars ON actions.ticker = bars.ticker AND ex_date <= date
    GROUP BY bars.ticker, date
)
SELECT
    ticker,
    arg_max(close, date) / arg_min(prev_close, date) AS price_growth,
    product((close + coalesce(cash, 0)) * coalesce(shares, 1) / prev_close) AS total_growth,
    coalesce(sum(dividends), 0)::BIGINT AS dividends,
    coalesce(sum(splits), 0)::BIGINT AS splits
FROM bars
LEFT JOIN per_bar USING (ticker, date)
WHERE bar_no > 1
GROUP BY ticker
