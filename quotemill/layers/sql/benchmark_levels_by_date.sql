-- needs: index_rows
WITH per_date AS (
    SELECT
        date,
        max(close) FILTER (ticker = '^HOMEX') AS home_index_close,
        max(close) FILTER (ticker = '^WRLDX') AS world_index_close,
        first_value(min(close) FILTER (ticker = '^HOMEX')) OVER (ORDER BY date) AS home_base,
        first_value(min(close) FILTER (ticker = '^WRLDX')) OVER (ORDER BY date) AS world_base
    FROM index_rows
    WHERE is_sound AND date IS NOT NULL
    GROUP BY date
)
SELECT
    date, home_index_close, world_index_close,
    round(100 * home_index_close / home_base, 4) AS home_index_normalized,
    round(100 * world_index_close / world_base, 4) AS world_index_normalized
FROM per_date
