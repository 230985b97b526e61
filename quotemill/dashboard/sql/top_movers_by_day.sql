-- needs: daily_returns
SELECT
    date,
    if(daily_return_pct > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return_pct) DESC, ticker)::INTEGER
        AS place,
    ticker, close_price, daily_return_pct
FROM daily_returns
WHERE daily_return_pct <> 0
QUALIFY place <= 5
