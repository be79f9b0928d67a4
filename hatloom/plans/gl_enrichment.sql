-- Ledger lines with fiscal year, voucher subtype, cost centre, account and
-- transaction currency amounts, and an error for lines that cannot be completed.
WITH c(company, home, cc, start_month) AS (
  VALUES ('Harbourline Headwear Pty Ltd', 'AUD', 'Main - HHW', 7), ('Harbourline Knitworks Co', 'CNY', 'Main - HKW', 1)
),
span AS (SELECT company, min(posting_date) AS lo, max(posting_date) AS hi FROM gl_lines GROUP BY company),
fy AS (
  SELECT s.company, CASE WHEN c.start_month = 1 THEN CAST(y AS VARCHAR) ELSE y || '-' || (y + 1) END AS fiscal_year,
    make_date(CAST(y AS BIGINT), c.start_month, 1) AS ys, CAST(make_date(CAST(y AS BIGINT), c.start_month, 1) + INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE) AS ye
  FROM span s JOIN c ON c.company = s.company, range(year(s.lo) - 1, year(s.hi) + 1) AS r(y)
),
yd AS (
  SELECT d.company, d.posting_date, min(f.fiscal_year) AS fiscal_year, count(f.fiscal_year) AS n
  FROM (SELECT DISTINCT company, posting_date FROM gl_lines) d
  LEFT JOIN fy f ON f.company = d.company AND d.posting_date BETWEEN f.ys AND f.ye
  GROUP BY d.company, d.posting_date
),
x AS (
  SELECT g.*, i.currency AS doc_cur, i.conversion_rate AS rate0,
    CASE WHEN i.doctype = 'Sales Invoice' AND i.is_return THEN 'Credit Note'
         WHEN i.doctype = 'Sales Invoice' AND i.is_debit_note THEN 'Debit Note'
         WHEN i.doctype = 'Purchase Invoice' AND i.is_return THEN 'Debit Note'
         ELSE i.doctype END AS subtype,
    coalesce(a.account_currency, c.home) AS acc_cur, c.home, c.cc, yd.fiscal_year AS fy, yd.n,
    g.voucher_type = 'Journal Entry' AS journal
  FROM gl_lines g
  LEFT JOIN invoices i ON i.name = g.voucher_no AND i.doctype = g.voucher_type
  LEFT JOIN gl_accounts a ON a.name = g.account
  LEFT JOIN c ON c.company = g.company
  LEFT JOIN yd ON yd.company = g.company AND yd.posting_date = g.posting_date
),
y AS (
  SELECT *,
    CAST(CASE WHEN coalesce(debit, 0) <> 0 AND coalesce(debit_in_account_currency, 0) = 0 AND NOT journal
              THEN CASE WHEN acc_cur = home THEN debit ELSE round(debit / rate0, 2) END
              ELSE debit_in_account_currency END AS DECIMAL(24,6)) AS d_acc,
    CAST(CASE WHEN coalesce(credit, 0) <> 0 AND coalesce(credit_in_account_currency, 0) = 0 AND NOT journal
              THEN CASE WHEN acc_cur = home THEN credit ELSE round(credit / rate0, 2) END
              ELSE credit_in_account_currency END AS DECIMAL(24,6)) AS c_acc,
    coalesce(doc_cur, home) AS t_cur, coalesce(rate0, 1) AS t_rate
  FROM x
)
SELECT name, voucher_type, voucher_no, posting_date, company, account,
  CASE WHEN n = 1 THEN fy END AS fiscal_year, coalesce(subtype, voucher_type) AS voucher_subtype,
  coalesce(cost_center, cc) AS cost_center, acc_cur AS account_currency, debit, credit,
  d_acc AS debit_in_account_currency, c_acc AS credit_in_account_currency,
  t_cur AS transaction_currency, CAST(t_rate AS DECIMAL(18,9)) AS transaction_exchange_rate,
  CAST(CASE WHEN acc_cur = t_cur THEN d_acc ELSE round(debit / t_rate, 6) END AS DECIMAL(24,6)) AS debit_in_transaction_currency,
  CAST(CASE WHEN acc_cur = t_cur THEN c_acc ELSE round(credit / t_rate, 6) END AS DECIMAL(24,6)) AS credit_in_transaction_currency,
  CASE WHEN n = 0 THEN 'no fiscal year' WHEN n > 1 THEN 'several fiscal years'
       WHEN NOT journal AND acc_cur <> home AND coalesce(rate0, 0) = 0 THEN 'foreign account without rate' END AS error
FROM y
