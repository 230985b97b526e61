-- needs: quoted_bars, bars
WITH quotes AS (
    SELECT
        upper(regexp_replace(ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS ticker,
        date,
        first(close ORDER BY requested_at DESC, close DESC) AS quoted_close
    FROM quoted_bars
    WHERE close > 0
    GROUP BY 1, 2
),
compared AS (
    SELECT ticker, date, 100 * abs(quoted_close - close) / close AS difference
    FROM quotes
    LEFT JOIN bars USING (ticker, date)
)
SELECT
    ticker,
    count(*) AS quoted_days,
    count(difference) AS compared_days,
    count(*) FILTER (difference > 0.1) AS mismatches,
    min(date) FILTER (difference > 0.1) AS first_mismatch_date,
    max(difference) AS max_difference_pct
FROM compared
GROUP BY ticker
