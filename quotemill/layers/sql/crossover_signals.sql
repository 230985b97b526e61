-- needs: rolling_metrics
SELECT
    ticker, date, if(sma_30d > sma_90d, 'golden', 'death') AS signal, close_price, sma_30d, sma_90d
FROM rolling_metrics
QUALIFY sign(sma_30d - sma_90d)
    NOT IN (0, lag(sign(sma_30d - sma_90d)) OVER (PARTITION BY ticker ORDER BY date))
