-- needs: growths
WITH days AS (
    SELECT
        ticker, date, date_trunc('month', date)::DATE AS month,
        if(growth > 1.5 OR growth < 0.6, 1, growth) AS growth
    FROM growths
),
participants AS (
    SELECT
        month_start, ticker,
        list(100 * ln(growth) ORDER BY date DESC) FILTER (date < month_start AND growth > 0) AS past,
        coalesce(product(growth) FILTER (month = month_start), 1) AS month_growth
    FROM days
    JOIN (SELECT DISTINCT month AS month_start FROM days) ON month <= month_start
    GROUP BY month_start, ticker
    HAVING bool_or(month = month_start - INTERVAL 1 MONTH) AND len(past) >= 30
),
members AS (
    SELECT
        month_start, ticker, month_growth,
        ceil(
            5 * row_number() OVER (
                PARTITION BY month_start
                ORDER BY round(sqrt(252) * list_stddev_samp(past[:30]), 4), ticker
            ) / count(*) OVER (PARTITION BY month_start)
        )::INT AS quintile
    FROM participants
),
portfolios AS (
    SELECT
        now.month_start, now.quintile,
        count(*) AS stocks,
        count(*) - count(earlier.ticker) AS entrants,
        avg(100 * (now.month_growth - 1)) AS return_pct
    FROM members AS now
    LEFT JOIN members AS earlier
        ON (earlier.ticker, earlier.quintile) = (now.ticker, now.quintile)
        AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT
    *,
    100 * product(1 + return_pct / 100) OVER (PARTITION BY quintile ORDER BY month_start)
        AS index_level
FROM portfolios
