-- needs: risk_return_summary
SELECT
    ticker, sector, cagr_pct, avg_volatility_30d, sharpe_proxy,
    if(cagr_pct > median(cagr_pct) OVER (), 'high', 'low') || '_return_'
        || if(avg_volatility_30d > median(avg_volatility_30d) OVER (), 'high', 'low') || '_risk'
        AS quadrant
FROM risk_return_summary
WHERE cagr_pct IS NOT NULL AND avg_volatility_30d IS NOT NULL
