-- Debit and credit notes per sales order over the whole period, and one row after the newest
-- note of each order for the value of its rate changes.
WITH adjustments AS (
WITH changes AS (
  SELECT docname, list_filter(CAST(json_extract(data, '$.changed') AS JSON[]), lambda c: c ->> 0 = 'rate')[1] AS change
  FROM order_records
  WHERE kind = 'versions' AND ref_doctype = 'Sales Order Item' AND contains(data, '"rate"') AND json_extract(data, '$.changed') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY docname ORDER BY creation, name) = 1
), lines AS (
  SELECT l.parent AS sales_order, l.idx, l.name, l.quotation,
    (l.rate - TRY_CAST(regexp_replace(change ->> 1, '[^0-9.\-]', '', 'g') AS DECIMAL(24, 6))) * l.qty AS value,
    coalesce(l.item_code, '') || ' change from ' || (change ->> 1) || ' to ' || (change ->> 2) AS note
  FROM order_records l LEFT JOIN changes c ON c.docname = l.name WHERE l.kind = 'sales_order_lines'
)
SELECT sales_order, first(quotation ORDER BY idx, name) FILTER (quotation <> '') AS quotation, sum(value) AS amount_update,
  coalesce(string_agg(note, ', ' ORDER BY idx, name), '') AS remark
FROM lines GROUP BY 1 HAVING sum(value) IS NOT NULL
), notes AS (
SELECT (SELECT max(l.sales_order) FROM invoice_lines l WHERE l.parent = i.name) AS sales_order,
  CASE WHEN i.is_debit_note THEN 'Debit Note' ELSE 'Credit Note' END AS row_type,
  i.name AS invoice, i.posting_date,
  CAST(CASE WHEN i.is_debit_note THEN i.grand_total ELSE 0 END AS DECIMAL(24,6)) AS debit,
  CAST(CASE WHEN NOT i.is_debit_note THEN i.grand_total ELSE 0 END AS DECIMAL(24,6)) AS credit,
  CAST(0 AS DECIMAL(24,6)) AS amount_update, CAST(NULL AS VARCHAR) AS remark,
  i.posting_date AS sort_date, i.name AS sort_invoice, 0 AS sort_kind
FROM invoices i
WHERE i.doctype = 'Sales Invoice' AND i.docstatus = 1 AND (i.is_return OR i.is_debit_note)
  AND i.posting_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
)
FROM notes
UNION ALL
SELECT sales_order, NULL, NULL, n.posting_date, 0, 0, a.amount_update, a.remark, n.posting_date, n.invoice, 1
FROM notes n JOIN adjustments a USING (sales_order) WHERE a.amount_update <> 0
QUALIFY row_number() OVER (PARTITION BY sales_order ORDER BY n.posting_date DESC, n.invoice DESC) = 1
