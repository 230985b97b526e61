-- needs: bars, index_bars
WITH paired AS (
    SELECT
        bars.ticker,
        index_bars.ticker AS index_ticker,
        100 * ln(bars.close / lag(bars.close) OVER by_date) AS y,
        100 * ln(index_bars.close / lag(index_bars.close) OVER by_date) AS x
    FROM bars
    JOIN index_bars USING (date)
    WHERE index_bars.ticker IN ('^HOMEX', '^WRLDX')
    WINDOW by_date AS (PARTITION BY bars.ticker, index_bars.ticker ORDER BY date)
)
SELECT
    ticker, index_ticker,
    count(y) AS observations,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x), 252 * regr_intercept(y, x), NULL) AS alpha_pct,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
    sqrt(252) * stddev_samp(y - x) AS tracking_error_pct
FROM paired
GROUP BY ticker, index_ticker
HAVING observations >= 30
