WITH parsed AS (
    SELECT list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM sector_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}')
)
SELECT
    fields[1] AS ticker,
    fields[2] AS company_name,
    fields[3] AS sector,
    fields[4] AS industry,
    fields[5] AS country,
    fields[6] AS currency
FROM parsed
