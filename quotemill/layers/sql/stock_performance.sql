-- needs: rebased_comparison_series, all_bars, rolling_metrics, crossover_signals
-- needs: benchmark_levels_by_date, company_profiles
WITH stock_columns AS (
    SELECT
        'stock' AS row_type,
        rolling_metrics.* EXCLUDE (company_name, close_price),
        company_profiles.company_name AS listed_name, sector, industry, signal,
        benchmark_levels_by_date.* EXCLUDE (date)
    FROM rolling_metrics
    LEFT JOIN crossover_signals USING (ticker, date)
    LEFT JOIN company_profiles USING (ticker)
    LEFT JOIN benchmark_levels_by_date USING (date)
)
SELECT
    date, ticker,
    if(row_type = 'stock', listed_name, index_name) AS company_name,
    if(row_type = 'stock', sector, 'Benchmark') AS sector,
    if(row_type = 'stock', industry, 'Benchmark') AS industry,
    row_type, close_price, high AS high_price, low AS low_price, open AS open_price, volume,
    daily_return_pct, log_return_pct, sma_30d, sma_90d,
    if(signal = 'golden', 1, 0) AS golden_cross,
    if(signal = 'death', 1, 0) AS death_cross,
    volatility_30d, volatility_60d, volatility_90d, high_52w, drawdown_from_52w_high_pct,
    normalized_price,
    home_index_close, world_index_close, home_index_normalized, world_index_normalized
FROM rebased_comparison_series
JOIN all_bars USING (row_type, ticker, date)
LEFT JOIN stock_columns USING (row_type, ticker, date)
