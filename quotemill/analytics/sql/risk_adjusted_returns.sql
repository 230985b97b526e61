-- needs: growths
WITH rates AS (
    SELECT
        upper(regexp_replace(currency, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS code,
        date AS set_on,
        arg_max(rate_pct, (fetched_at, rate_pct)) AS rate_pct
    FROM risk_free_rates
    WHERE isfinite(rate_pct)
    GROUP BY ALL
),
currencies AS (
    SELECT
        ticker,
        min(upper(regexp_replace(currency, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS code
    FROM sectors
    GROUP BY ticker
),
compounded AS (
    SELECT
        ticker, date, date - since AS days, 100 * ln(growth) AS return_pct,
        if(since - set_on <= 45, rate_pct, 0) AS rate,
        product(coalesce(growth, 1)) OVER (PARTITION BY ticker ORDER BY date) AS wealth
    FROM growths
    LEFT JOIN currencies USING (ticker)
    ASOF LEFT JOIN rates ON rates.code = currencies.code AND set_on <= since
)
SELECT
    ticker,
    count(return_pct) AS observations,
    252 * avg(return_pct) AS annual_return_pct,
    nullif(100 * (arg_max(wealth, date) ** (365 / sum(days)) - 1), 'inf') AS cagr_pct,
    sum(rate * days) / sum(days) AS risk_free_pct,
    sqrt(252) * stddev_samp(return_pct) AS volatility_pct,
    sqrt(252 * avg(if(return_pct > rate / 252, 0, (return_pct - rate / 252) ** 2)))
        AS downside_volatility_pct,
    100 * min(wealth / peak - 1) AS max_drawdown_pct,
    (annual_return_pct - risk_free_pct) / nullif(volatility_pct, 0) AS sharpe_ratio,
    (annual_return_pct - risk_free_pct) / nullif(downside_volatility_pct, 0) AS sortino_ratio,
    cagr_pct / nullif(-max_drawdown_pct, 0) AS calmar_ratio
FROM (SELECT *, max(wealth) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM compounded)
GROUP BY ticker
HAVING observations > 0
