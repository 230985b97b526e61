-- needs: bars, actions
WITH moves AS (
    SELECT
        *,
        lag(date) OVER by_date AS prev_date,
        lag(close, 2) OVER by_date AS two_back,
        lead(close) OVER by_date AS next_close
    FROM bars
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
)
SELECT
    ticker, date,
    close / prev_close AS price_ratio,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM actions
            WHERE actions.ticker = moves.ticker AND kind = 'split'
                AND ex_date > prev_date AND ex_date <= date
        ) THEN 'split'
        WHEN next_close / prev_close BETWEEN 0.8 AND 1.25 THEN 'spike'
        WHEN close / two_back BETWEEN 0.8 AND 1.25 THEN 'rebound'
        ELSE 'unexplained'
    END AS cause
FROM moves
WHERE price_ratio > 1.5 OR price_ratio < 0.6
