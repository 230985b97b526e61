-- needs: stock_performance
SELECT
    date, open_price, high_price, low_price, close_price, volume,
    sma_30d, sma_90d, golden_cross, death_cross
FROM stock_performance
WHERE row_type = 'stock' AND ticker = 'VELQ.ZQ'
