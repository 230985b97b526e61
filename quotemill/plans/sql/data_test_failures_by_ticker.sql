-- Only the tests that the layers' own definitions allow to fail are spelled out.
-- needs: stage_daily_prices, stock_performance
WITH failures_by_column AS (
    SELECT
        'stage_daily_prices' AS relation, ticker AS owner, 'not_null' AS test_name,
        count(*) - count(COLUMNS(*))
    FROM stage_daily_prices
    GROUP BY ticker
    UNION ALL BY NAME
    SELECT
        'stage_daily_prices' AS relation, ticker AS owner, 'positive' AS test_name,
        count(*) FILTER (open_price <= 0) AS open_price,
        count(*) FILTER (close_price <= 0) AS close_price
    FROM stage_daily_prices
    GROUP BY ticker
    UNION ALL BY NAME
    SELECT
        'stock_performance' AS relation, ticker AS owner, 'not_null' AS test_name,
        count(*) - count(sector) AS sector
    FROM stock_performance
    GROUP BY ticker
)
SELECT relation, owner AS ticker, column_name, test_name, failures
FROM (
    UNPIVOT failures_by_column
    ON COLUMNS(* EXCLUDE (relation, owner, test_name)) INTO NAME column_name VALUE failures
)
WHERE failures > 0
