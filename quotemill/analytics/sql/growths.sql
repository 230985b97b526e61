-- Every bar with what a share held since the bar before has grown by; null on the first.
-- needs: bars, actions
SELECT
    spans.ticker, date, since,
    (close + coalesce(sum(amount) FILTER (kind = 'dividend'), 0))
        * coalesce(product(amount) FILTER (kind = 'split'), 1) / prev_close AS growth
FROM (SELECT *, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS since FROM bars) AS spans
LEFT JOIN actions ON actions.ticker = spans.ticker AND ex_date > since AND ex_date <= date
GROUP BY spans.ticker, date, since, close, prev_close
