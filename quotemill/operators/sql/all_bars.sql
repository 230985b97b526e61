-- Stock and index bars together.
-- needs: bars, index_bars
SELECT 'stock' AS row_type, * FROM bars
UNION ALL BY NAME
SELECT 'benchmark' AS row_type, * FROM index_bars
