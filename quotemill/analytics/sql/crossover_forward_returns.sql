-- needs: crossover_signals, bars
WITH outcomes AS (
    SELECT signal, horizon, 100 * (ahead.close / close_price - 1) AS outcome
    FROM (SELECT *, unnest([5, 21, 63]) AS horizon FROM crossover_signals) AS crossing
    JOIN bars USING (ticker, date)
    JOIN bars AS ahead ON ahead.ticker = bars.ticker AND ahead.bar_no = bars.bar_no + horizon
    WHERE bars.bar_no >= 92
)
SELECT
    signal, horizon,
    count(*) AS signals,
    avg(outcome) AS mean_return_pct,
    median(outcome) AS median_return_pct,
    count(*) FILTER (outcome > 0) / count(*) AS share_positive
FROM outcomes
GROUP BY signal, horizon
