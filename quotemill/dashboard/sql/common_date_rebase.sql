-- needs: all_bars
WITH bases AS (
    SELECT row_type, ticker, max(date) AS base_date, arg_max(nanos, date) AS base
    FROM all_bars
    WHERE date <= DATE '2024-12-31'
    GROUP BY row_type, ticker
)
SELECT
    row_type, ticker, date, base_date,
    (2000000 * nanos + base) // (2 * base) / 1e4 AS normalized_price
FROM all_bars
JOIN bases USING (row_type, ticker)
WHERE date >= DATE '2024-12-31'
