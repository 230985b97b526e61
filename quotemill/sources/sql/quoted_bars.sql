-- Every element with a valid day in the second vendor's usable answers.
-- needs: answers
WITH fields AS (
    SELECT
        response_id, ticker, requested_at, place,
        if(json_type(element, '$.day') = 'VARCHAR', element ->> 'day', NULL) AS day,
        if(json_type(element, '$.open') = 'VARCHAR', element ->> 'open', NULL) AS open,
        if(json_type(element, '$.high') = 'VARCHAR', element ->> 'high', NULL) AS high,
        if(json_type(element, '$.low') = 'VARCHAR', element ->> 'low', NULL) AS low,
        if(json_type(element, '$.close') = 'VARCHAR', element ->> 'close', NULL) AS close,
        if(json_type(element, '$.volume') = 'VARCHAR', element ->> 'volume', NULL) AS volume
    FROM (
        SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM answers
    )
)
SELECT
    response_id, ticker, requested_at, place,
    try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    try_cast(regexp_extract(open, '^[+-]?[0-9.]+$') AS DOUBLE) AS open,
    try_cast(regexp_extract(high, '^[+-]?[0-9.]+$') AS DOUBLE) AS high,
    try_cast(regexp_extract(low, '^[+-]?[0-9.]+$') AS DOUBLE) AS low,
    try_cast(regexp_extract(close, '^[+-]?[0-9.]+$') AS DOUBLE) AS close,
    try_cast(regexp_extract(volume, '^[+-]?[0-9]+$') AS BIGINT) AS volume
FROM fields
WHERE date IS NOT NULL
