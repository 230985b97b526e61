-- needs: bars
SELECT
    ticker, period,
    date_trunc(period, date)::DATE AS period_start,
    arg_min(open, date) AS open_price,
    max(high) AS high_price,
    min(low) AS low_price,
    arg_max(close, date) AS close_price,
    sum(volume)::BIGINT AS volume,
    count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars)
GROUP BY ticker, period, period_start
