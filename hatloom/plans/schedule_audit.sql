-- Payment schedule rules: the template's instalments on the grand total of each
-- uncancelled invoice, against what the invoice leaves payable.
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
  WHERE i.docstatus < 2 AND NOT (i.doctype = 'Sales Invoice' AND i.is_pos)
),
d AS (
  SELECT *,
    CAST(CASE WHEN adv = 0 THEN g WHEN home_account THEN round((b - adv) / conversion_rate, 2) ELSE g - adv END
         AS DECIMAL(24,6)) AS payable,
    CAST(CASE WHEN adv = 0 THEN b WHEN home_account THEN b - adv ELSE round((g - adv) * conversion_rate, 2) END
         AS DECIMAL(24,6)) AS base_payable
  FROM d0
),
s AS (
  SELECT i.name AS invoice, t.term AS idx,
    greatest(CASE t.rule WHEN 'days' THEN CAST(b0 + t.n AS DATE) WHEN 'month_end' THEN CAST(last_day(b0) + t.n AS DATE)
                    WHEN 'months_end' THEN last_day(b0 + to_months(t.n)) END, i.posting_date) AS due_date,
    round(t.portion * i.grand_total * 0.01, 2) AS amount, round(t.portion * i.base_grand_total * 0.01, 2) AS base_amount
  FROM (SELECT *, coalesce(bill_date, posting_date) AS b0 FROM invoices WHERE docstatus = 1) i
  JOIN terms t ON t.template = i.payment_terms_template
),
r AS (SELECT s.*, d.doctype, d.payable, d.base_payable FROM s JOIN d ON d.name = s.invoice)
SELECT doctype, invoice AS name, idx, 'duplicate_due_date' AS rule FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice, due_date ORDER BY idx) AS n FROM r
) WHERE n > 1
UNION ALL
SELECT doctype, invoice, NULL, 'schedule_above_payable' FROM r
GROUP BY invoice, doctype, payable, base_payable
HAVING round(sum(amount), 2) - round(payable, 2) > 0.1 OR round(sum(base_amount), 2) - round(base_payable, 2) > 0.1
UNION ALL
SELECT doctype, name, NULL, 'missing_due_date' FROM d WHERE doctype = 'Sales Invoice' AND due_date IS NULL
UNION ALL
SELECT doctype, invoice, idx, 'due_before_order' FROM r JOIN (
  SELECT l.parent, max(o.transaction_date) AS ordered FROM invoice_lines l
  JOIN order_records o ON o.kind = 'sales_orders' AND o.name = l.sales_order GROUP BY l.parent
) x ON x.parent = r.invoice WHERE due_date < ordered
