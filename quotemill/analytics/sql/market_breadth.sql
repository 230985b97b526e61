-- needs: bars, rolling_metrics
WITH per_date AS (
    SELECT
        date,
        count(*) FILTER (close > prev_close) AS advancers,
        count(*) FILTER (close < prev_close) AS decliners,
        count(*) FILTER (close = prev_close) AS unchanged,
        count(*) FILTER (close = high_52w) AS at_52w_high,
        count(*) FILTER (close < 0.8 * high_52w) AS deep_drawdowns
    FROM bars
    JOIN rolling_metrics USING (ticker, date)
    GROUP BY date
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY date)::BIGINT AS advance_decline_line
FROM per_date
