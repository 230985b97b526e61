-- z is the quantile of the standard normal distribution at each confidence level.
-- needs: rolling_metrics
WITH tested AS (
    SELECT ticker, -log_return_pct AS loss, lag(volatility_30d) OVER by_date / sqrt(252) AS sigma
    FROM rolling_metrics
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
    QUALIFY row_number() OVER by_date > 30
)
SELECT
    ticker, confidence_pct,
    count(*) AS days,
    count(*) FILTER (loss > z * sigma) AS breaches,
    days * (100 - confidence_pct) / 100 AS expected_breaches,
    2 * breaches * ln(greatest(breaches, 1) / expected_breaches)
        + 2 * (days - breaches) * ln(greatest(days - breaches, 1) / (days - expected_breaches))
        AS likelihood_ratio,
    CASE
        WHEN likelihood_ratio <= 3.841458820694124 THEN 'adequate'
        WHEN breaches > expected_breaches THEN 'risk_understated'
        ELSE 'risk_overstated'
    END AS verdict
FROM (
    SELECT
        *,
        unnest([95, 99]) AS confidence_pct,
        unnest([1.6448536269514722, 2.3263478740408408]) AS z
    FROM tested
)
GROUP BY ticker, confidence_pct
