-- needs: bars
SELECT
    ticker,
    date,
    100 * (close - prev_close) / prev_close AS simple_return,
    100 * ln(close / prev_close) AS log_return
FROM bars
WHERE bar_no > 1
