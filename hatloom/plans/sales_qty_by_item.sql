-- Sales quantity per item of Harbourline Headwear Pty Ltd, any docstatus.
SELECT l.item_code, CAST(SUM(l.qty) AS DECIMAL(38,6)) AS qty
FROM invoice_lines l JOIN invoices i ON l.parent = i.name
WHERE i.doctype = 'Sales Invoice' AND i.company = 'Harbourline Headwear Pty Ltd'
  AND i.posting_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
GROUP BY l.item_code
