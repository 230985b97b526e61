-- Each listed ticker's least entry.
SELECT DISTINCT ON (ticker) ticker, company_name, sector, industry
FROM sectors
ORDER BY ticker, sector NULLS LAST, industry NULLS LAST, company_name NULLS LAST
