-- The second vendor's responses, with the array of bars where there is a usable one.
SELECT
    *,
    CASE WHEN json_type(document, '$.bars') = 'ARRAY' THEN json_extract(document, '$.bars[*]') END
        AS elements
FROM (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM vendor_responses
)
