-- One bar per index and day.
-- needs: index_rows
SELECT *, round(close * 1e9)::HUGEINT AS nanos
FROM index_rows
WHERE is_sound AND ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY ingested_at DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, volume DESC NULLS LAST, index_name DESC NULLS LAST
) = 1
