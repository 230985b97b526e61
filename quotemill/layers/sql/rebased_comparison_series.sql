-- needs: all_bars
SELECT
    row_type, ticker, date,
    close AS close_price,
    (2000000 * nanos + base) // (2 * base) / 1e4 AS normalized_price
FROM (SELECT *, arg_min(nanos, date) OVER (PARTITION BY row_type, ticker) AS base FROM all_bars)
WHERE row_type = 'benchmark' OR bar_no > 1
