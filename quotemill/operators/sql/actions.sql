-- The last sound report of each split and dividend.
SELECT DISTINCT ON (ticker, ex_date, kind) ticker, ex_date, kind, amount
FROM vendor_actions
WHERE kind IN ('split', 'dividend') AND ex_date IS NOT NULL AND isfinite(amount) AND amount > 0
ORDER BY ticker, ex_date, kind, fetched_at DESC, amount DESC
