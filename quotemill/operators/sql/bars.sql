-- One bar per stock and day, numbered by date. nanos is the close as a whole number of
-- billionths, with which other statements round in exact integer arithmetic.
-- needs: stock_rows
SELECT
    *,
    row_number() OVER by_date AS bar_no,
    lag(close) OVER by_date AS prev_close,
    lag(nanos) OVER by_date AS prev_nanos
FROM (
    SELECT
        *,
        round(close * 1e9)::HUGEINT AS nanos,
        count(*) OVER (PARTITION BY ticker, date) AS versions
    FROM stock_rows
    WHERE is_sound AND ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingested_at DESC, close DESC, open DESC, high DESC, low DESC,
            volume DESC NULLS LAST, company_name DESC NULLS LAST
    ) = 1
)
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
