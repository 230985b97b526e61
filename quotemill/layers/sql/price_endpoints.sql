-- needs: bars
WITH ends AS (
    SELECT
        ticker,
        min(date) AS first_date,
        max(date) AS last_date,
        arg_min(close, date) AS first_close,
        arg_max(close, date) AS last_close,
        count(*) AS total_rows,
        last_date - first_date AS days_in_period,
        100 * ((last_close / first_close) ** (365 / nullif(days_in_period, 0)) - 1) AS growth
    FROM bars
    GROUP BY ticker
)
SELECT * EXCLUDE (growth), if(isfinite(growth), round(growth, 4), NULL) AS cagr_pct
FROM ends
