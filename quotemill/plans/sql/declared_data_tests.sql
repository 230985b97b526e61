-- needs: stage_daily_prices, stock_performance, risk_return_summary
WITH failures_by_column AS (
    SELECT 'stage_daily_prices' AS relation, 'not_null' AS test_name, count(*) - count(COLUMNS(*))
    FROM stage_daily_prices
    UNION ALL BY NAME
    SELECT 'daily_returns' AS relation, 'not_null' AS test_name, count(*) - count(COLUMNS(*))
    FROM (SELECT date, ticker, daily_return_pct FROM daily_returns)
    UNION ALL BY NAME
    SELECT 'rolling_metrics' AS relation, 'not_null' AS test_name, count(*) - count(COLUMNS(*))
    FROM (SELECT date, ticker FROM rolling_metrics)
    UNION ALL BY NAME
    SELECT 'stock_performance' AS relation, 'not_null' AS test_name, count(*) - count(COLUMNS(*))
    FROM (SELECT date, ticker, sector, normalized_price FROM stock_performance)
    UNION ALL BY NAME
    SELECT 'risk_return_summary' AS relation, 'not_null' AS test_name, count(*) - count(COLUMNS(*))
    FROM (SELECT ticker FROM risk_return_summary)
    UNION ALL BY NAME
    SELECT
        'stage_daily_prices' AS relation,
        'positive' AS test_name,
        count(*) FILTER (open_price <= 0) AS open_price,
        count(*) FILTER (close_price <= 0) AS close_price
    FROM stage_daily_prices
    UNION ALL BY NAME
    SELECT 'risk_return_summary' AS relation, 'unique' AS test_name, count(ticker) AS ticker
    FROM (SELECT ticker FROM risk_return_summary GROUP BY ticker HAVING count(*) > 1)
)
SELECT relation, column_name, test_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    UNPIVOT failures_by_column
    ON COLUMNS(* EXCLUDE (relation, test_name)) INTO NAME column_name VALUE failures
)
