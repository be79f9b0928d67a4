-- Ledger entries and invoices entered more than one day after their posting date.
SELECT 'stock_ledger' AS source, name, posting_date, CAST(date_diff('day', posting_date, CAST(creation AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT DISTINCT ON (name) name, posting_date, creation FROM stock_ledger ORDER BY name)
WHERE date_diff('day', posting_date, CAST(creation AS DATE)) > 1
UNION ALL
SELECT 'invoices', name, posting_date, CAST(date_diff('day', posting_date, CAST(creation AS DATE)) AS INTEGER)
FROM invoices WHERE date_diff('day', posting_date, CAST(creation AS DATE)) > 1
