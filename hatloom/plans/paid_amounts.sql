-- Paid amount of paid or point-of-sale invoices, in document and company currency.
WITH cash AS (
  SELECT company, min(name) AS cash_account FROM gl_accounts
  WHERE account_type = 'Cash' AND NOT is_group GROUP BY company
),
docs AS (
  SELECT *, CASE WHEN disable_rounded_total OR coalesce(rounded_total, 0) = 0 THEN grand_total ELSE rounded_total END
            - outstanding_amount - coalesce(write_off_amount, 0) AS settled
  FROM invoices WHERE docstatus < 2 AND (is_pos OR status = 'Paid')
),
p AS (
  SELECT *, CASE WHEN is_return AND grand_total > settled THEN grand_total
                 WHEN settled = 0 AND outstanding_amount > 0 THEN outstanding_amount
                 ELSE settled END AS paid
  FROM docs
)
SELECT p.doctype, p.name, p.company, p.is_return,
  CAST(round(p.paid, 2) AS DECIMAL(24,2)) AS paid_amount,
  CAST(round(p.paid * p.conversion_rate, 2) AS DECIMAL(24,2)) AS base_paid_amount,
  c.cash_account,
  CASE WHEN c.cash_account IS NULL THEN 'no cash or bank account' END AS reject
FROM p LEFT JOIN cash c ON c.company = p.company
