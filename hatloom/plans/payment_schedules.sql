-- Payment schedule rows from each invoice's template, else one 100% row,
-- re-split from the payable (total - write-off - advance) in both currencies.
WITH terms(template, term, portion, rule, n) AS (
  VALUES ('Net 30', 1, CAST(100 AS DECIMAL(9,6)), 'days', 30), ('Net 60', 1, CAST(100 AS DECIMAL(9,6)), 'days', 60),
         ('30% Deposit 70% EOM', 1, CAST(30 AS DECIMAL(9,6)), 'days', 0),
         ('30% Deposit 70% EOM', 2, CAST(70 AS DECIMAL(9,6)), 'month_end', 0),
         ('End of Next Month', 1, CAST(100 AS DECIMAL(9,6)), 'months_end', 1)
),
c(company, home) AS (VALUES ('Harbourline Headwear Pty Ltd', 'AUD'), ('Harbourline Knitworks Co', 'CNY')),
d0 AS (
  SELECT i.*, coalesce(i.party_account_currency = c.home, false) AS home_account,
    coalesce(i.total_advance, 0) AS adv,
    CASE WHEN coalesce(i.rounded_total, 0) <> 0 THEN i.rounded_total ELSE i.grand_total END
      - coalesce(i.write_off_amount, 0) AS g,
    CASE WHEN coalesce(i.base_rounded_total, 0) <> 0 THEN i.base_rounded_total ELSE i.base_grand_total END
      - round(coalesce(i.write_off_amount, 0) * i.conversion_rate, 2) AS b
  FROM invoices i LEFT JOIN c ON c.company = i.company
  WHERE i.docstatus < 2 AND NOT i.is_return AND NOT i.is_pos
),
d AS (
  SELECT *,
    CAST(CASE WHEN adv = 0 THEN g WHEN home_account THEN round((b - adv) / conversion_rate, 2) ELSE g - adv END
         AS DECIMAL(24,6)) AS payable,
    CAST(CASE WHEN adv = 0 THEN b WHEN home_account THEN b - adv ELSE round((g - adv) * conversion_rate, 2) END
         AS DECIMAL(24,6)) AS base_payable,
    coalesce(bill_date, posting_date) AS base
  FROM d0
),
rows AS (
  SELECT d.name AS invoice, t.term AS idx, t.template AS payment_term,
    greatest(CASE t.rule WHEN 'days' THEN CAST(base + t.n AS DATE) WHEN 'month_end' THEN CAST(last_day(base) + t.n AS DATE)
                    WHEN 'months_end' THEN last_day(base + to_months(t.n)) END, d.posting_date) AS due_date,
    t.portion AS invoice_portion, d.payable, d.base_payable, 'template' AS source
  FROM d JOIN terms t ON t.template = d.payment_terms_template
  UNION ALL
  SELECT d.name, 1, NULL, coalesce(d.due_date, d.base), CAST(100 AS DECIMAL(9,6)), d.payable, d.base_payable, 'single'
  FROM d WHERE d.payment_terms_template IS NULL
     OR d.payment_terms_template NOT IN (SELECT template FROM terms)
)
SELECT invoice, idx, payment_term, due_date, invoice_portion,
  CAST(round(payable * invoice_portion * 0.01, 2) AS DECIMAL(24,2)) AS payment_amount,
  CAST(round(base_payable * invoice_portion * 0.01, 2) AS DECIMAL(24,2)) AS base_payment_amount,
  CAST(round(payable * invoice_portion * 0.01, 2) AS DECIMAL(24,2)) AS outstanding,
  source, max(due_date) OVER (PARTITION BY invoice) AS invoice_due_date
FROM rows
