-- needs: bars, actions
SELECT
    bars.ticker, date,
    close AS close_price,
    coalesce(product(amount), 1) AS split_factor,
    close / split_factor AS adjusted_close
FROM bars
LEFT JOIN actions ON actions.ticker = bars.ticker AND kind = 'split' AND ex_date > date
GROUP BY bars.ticker, date, close
