-- Each listed ticker's least sector and least country.
SELECT ticker, min(sector) AS sector, min(country) AS country
FROM sectors
GROUP BY ticker
