-- Two opposite ledger lines per discounted line of an uncancelled invoice, plus one
-- per header discount, on the discount account that the invoice names.
WITH cc(company, cost_center) AS (
  VALUES ('Harbourline Headwear Pty Ltd', 'Main - HHW'), ('Harbourline Knitworks Co', 'Main - HKW')
),
h AS (
  SELECT i.*, a.discount_account, cc.cost_center AS default_cc, i.doctype = 'Sales Invoice' AS sales
  FROM invoices i JOIN accounting_records a ON a.kind = 'invoice_settings' AND a.name = i.name
  LEFT JOIN cc ON cc.company = i.company WHERE i.docstatus < 2 AND a.discount_account IS NOT NULL
),
l AS (
  SELECT h.doctype, h.name, x.idx, h.posting_date, h.company, h.party, h.sales, h.discount_account, x.income_account,
    x.cost_center, CAST(round(x.discount_amount * x.qty, 2) AS DECIMAL(24,2)) AS amt,
    CAST(round(x.discount_amount * x.qty * h.conversion_rate, 2) AS DECIMAL(24,2)) AS base
  FROM invoice_lines x JOIN h ON h.name = x.parent WHERE coalesce(x.discount_amount, 0) <> 0
),
e AS (
  SELECT doctype, name, idx, posting_date, company, party, discount_account AS account, sales AS dr, amt, base, cost_center FROM l
  UNION ALL
  SELECT doctype, name, idx, posting_date, company, party, income_account, NOT sales, amt, base, cost_center FROM l
  UNION ALL
  SELECT doctype, name, NULL, posting_date, company, party, discount_account, sales,
    CAST(round(discount_amount * conversion_rate, 2) AS DECIMAL(24,2)),
    CAST(round(discount_amount * conversion_rate, 2) AS DECIMAL(24,2)), default_cc
  FROM h WHERE coalesce(discount_amount, 0) <> 0
)
SELECT doctype AS voucher_type, name AS voucher_no, idx, posting_date, company, party AS against, account,
  CASE WHEN dr THEN base ELSE 0 END AS debit, CASE WHEN dr THEN 0 ELSE base END AS credit,
  CASE WHEN dr THEN amt ELSE 0 END AS debit_in_account_currency,
  CASE WHEN dr THEN 0 ELSE amt END AS credit_in_account_currency, cost_center
FROM e
