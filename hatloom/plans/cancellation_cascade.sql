SELECT 'cancel journal' AS action, j.journal AS name, min(i.name) AS because_of
FROM accounting_records j JOIN invoices i ON i.doctype = j.reference_type AND i.name = j.reference_name AND i.docstatus = 2
WHERE j.kind = 'journal_lines' AND j.is_system_generated AND j.docstatus = 1 AND j.voucher_type IN ('Credit Note', 'Debit Note')
GROUP BY 1, 2
UNION ALL
SELECT 'clear order link', p.name, o.name
FROM order_records p JOIN order_records o ON o.kind = 'sales_orders' AND o.docstatus = 2 AND o.name = p.sales_order
WHERE p.kind = 'purchase_order_lines' AND p.docstatus < 2
