-- Overdue status of submitted invoices as of 2026-06-30.
WITH terms(template, term, portion, rule, n) AS (
  VALUES ('Net 30', 1, CAST(100 AS DECIMAL(9,6)), 'days', 30), ('Net 60', 1, CAST(100 AS DECIMAL(9,6)), 'days', 60),
         ('30% Deposit 70% EOM', 1, CAST(30 AS DECIMAL(9,6)), 'days', 0),
         ('30% Deposit 70% EOM', 2, CAST(70 AS DECIMAL(9,6)), 'month_end', 0),
         ('End of Next Month', 1, CAST(100 AS DECIMAL(9,6)), 'months_end', 1)
),
docs AS (
  SELECT name, status, posting_date, due_date, payment_terms_template, outstanding_amount,
         COALESCE(bill_date, posting_date) AS base,
         CASE WHEN COALESCE(party_account_currency <> currency, false) THEN
                CASE WHEN disable_rounded_total OR COALESCE(base_rounded_total, 0) = 0 THEN base_grand_total ELSE base_rounded_total END
              ELSE CASE WHEN disable_rounded_total OR COALESCE(rounded_total, 0) = 0 THEN grand_total ELSE rounded_total END
         END AS total
  FROM invoices WHERE docstatus = 1
), inst AS (
  SELECT i.name, i.status, i.outstanding_amount, i.total,
         greatest(CASE WHEN t.template IS NULL THEN i.due_date ELSE CASE t.rule WHEN 'days' THEN CAST(base + t.n AS DATE) WHEN 'month_end' THEN CAST(last_day(base) + t.n AS DATE)
                  WHEN 'months_end' THEN last_day(base + to_months(t.n)) END END, i.posting_date) AS due,
         ROUND(COALESCE(t.portion, 100) * i.total * CAST(0.01 AS DECIMAL(3,2)), 2) AS amount
  FROM docs i LEFT JOIN terms t ON t.template = i.payment_terms_template
), per_doc AS (
  SELECT name, status, outstanding_amount, total,
         COALESCE(SUM(CASE WHEN due < DATE '2026-06-30' THEN amount END), 0) AS due_before
  FROM inst GROUP BY name, status, outstanding_amount, total
)
SELECT name AS invoice, status,
  CASE WHEN (starts_with(status, 'Unpaid') OR starts_with(status, 'Partly Paid')) AND outstanding_amount > 0
            AND total - outstanding_amount < due_before
       THEN CASE WHEN ends_with(status, ' and Discounted') THEN 'Overdue and Discounted' ELSE 'Overdue' END
       ELSE status END AS new_status,
  CAST(ROUND(due_before, 2) AS DECIMAL(24,2)) AS due_before_as_of
FROM per_doc
