-- Returns booked on another party account than their original, and lines whose
-- income or expense account is the invoice's party account, and purchases from suppliers on hold.
SELECT r.doctype, r.name, CAST(NULL AS INTEGER) AS idx, 'return_account_mismatch' AS rule
FROM invoices r JOIN invoices o ON o.name = r.return_against
WHERE r.is_return AND o.doctype = r.doctype AND o.party_account <> r.party_account
UNION ALL
SELECT i.doctype, i.name, l.idx, 'line_posts_to_party_account'
FROM invoice_lines l JOIN invoices i ON i.name = l.parent
WHERE l.income_account = i.party_account
UNION ALL
SELECT i.doctype, i.name, NULL, 'supplier_on_hold'
FROM invoices i JOIN payment_records h ON h.kind = 'supplier_holds' AND h.name = i.party
WHERE i.doctype = 'Purchase Invoice' AND h.on_hold AND h.hold_type IN ('All', 'Invoices')
  AND (h.release_date IS NULL OR h.release_date >= DATE '2026-06-30')
