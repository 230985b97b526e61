-- needs: answers
SELECT
    run_date, ticker,
    count(DISTINCT attempt) AS attempts,
    CASE
        WHEN bool_or(len(elements) > 0) THEN 'loaded'
        WHEN count(elements) > 0 THEN 'no_data'
        ELSE 'failed'
    END AS outcome,
    min(attempt) FILTER (elements IS NOT NULL) AS first_usable_attempt,
    count(*) FILTER (http_status = 429) > 0 AS rate_limited,
    last(http_status ORDER BY requested_at, response_id) AS last_http_status
FROM answers
GROUP BY run_date, ticker
