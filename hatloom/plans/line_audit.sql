-- Invoice lines and invoices breaking quantity and total rules.
WITH l AS (
  SELECT l.*, i.doctype, i.is_debit_note, i.name AS found FROM invoice_lines l LEFT JOIN invoices i ON i.name = l.parent
)
SELECT doctype, parent AS name, idx, 'zero_qty' AS rule FROM l WHERE COALESCE(qty, 0) = 0 AND NOT COALESCE(is_debit_note, false)
UNION ALL SELECT doctype, parent, idx, 'missing_item' FROM l WHERE item_code IS NULL
UNION ALL SELECT doctype, parent, idx, 'orphan_line' FROM l WHERE found IS NULL
UNION ALL SELECT doctype, name, CAST(NULL AS INTEGER), 'negative_total' FROM invoices WHERE NOT is_return AND grand_total < 0
