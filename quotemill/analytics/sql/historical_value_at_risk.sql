-- needs: unrounded_returns
WITH ordered AS (
    SELECT
        ticker, simple_return,
        row_number() OVER (PARTITION BY ticker ORDER BY simple_return) AS place,
        count(*) OVER (PARTITION BY ticker) AS observations
    FROM unrounded_returns
)
SELECT
    ticker, confidence_pct, observations,
    count(*) AS tail_days,
    -max(simple_return) AS value_at_risk_pct,
    -avg(simple_return) AS expected_shortfall_pct
FROM (SELECT *, unnest([95, 99]) AS confidence_pct FROM ordered)
WHERE 100 * (place - 1) < observations * (100 - confidence_pct)
GROUP BY ticker, confidence_pct, observations
