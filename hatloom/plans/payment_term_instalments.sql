-- Instalments of submitted invoices by payment terms template.
WITH terms(template, term, portion, rule, n) AS (
  VALUES ('Net 30', 1, CAST(100 AS DECIMAL(9,6)), 'days', 30), ('Net 60', 1, CAST(100 AS DECIMAL(9,6)), 'days', 60),
         ('30% Deposit 70% EOM', 1, CAST(30 AS DECIMAL(9,6)), 'days', 0),
         ('30% Deposit 70% EOM', 2, CAST(70 AS DECIMAL(9,6)), 'month_end', 0),
         ('End of Next Month', 1, CAST(100 AS DECIMAL(9,6)), 'months_end', 1)
),
docs AS (SELECT *, COALESCE(bill_date, posting_date) AS base FROM invoices WHERE docstatus = 1)
SELECT i.name AS invoice, t.term, t.portion,
  greatest(CASE t.rule WHEN 'days' THEN CAST(base + t.n AS DATE) WHEN 'month_end' THEN CAST(last_day(base) + t.n AS DATE)
                  WHEN 'months_end' THEN last_day(base + to_months(t.n)) END, i.posting_date) AS due_date,
  CAST(ROUND(t.portion * i.grand_total * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(24,2)) AS payment_amount,
  CAST(ROUND(t.portion * i.base_grand_total * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(24,2)) AS base_payment_amount
FROM docs i JOIN terms t ON t.template = i.payment_terms_template
