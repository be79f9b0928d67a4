-- Submitted return and debit-note sales invoices of every customer.
SELECT i.name AS invoice, i.posting_date, i.party AS customer,
  (SELECT max(l.sales_order) FROM invoice_lines l WHERE l.parent = i.name) AS sales_order,
  i.is_return, i.is_debit_note,
  CAST(CASE WHEN i.is_debit_note THEN i.grand_total ELSE 0 END AS DECIMAL(24,6)) AS debit,
  CAST(CASE WHEN NOT i.is_debit_note THEN i.grand_total ELSE 0 END AS DECIMAL(24,6)) AS credit
FROM invoices i
WHERE i.doctype = 'Sales Invoice' AND i.docstatus = 1 AND (i.is_return OR i.is_debit_note)
  AND i.posting_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
