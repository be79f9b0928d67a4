-- Monthly debit, credit and net per account rolled up to every ancestor.
WITH RECURSIVE up(account, ancestor) AS (
  SELECT name, name FROM gl_accounts
  UNION
  SELECT u.account, a.parent_account FROM up u JOIN gl_accounts a ON a.name = u.ancestor
  WHERE a.parent_account IS NOT NULL
), lines AS (
  SELECT company, account, CAST(date_trunc('month', posting_date) AS DATE) AS month, debit, credit
  FROM gl_lines WHERE NOT is_cancelled
), counted AS (
  SELECT l.company, u.ancestor AS account, l.month, l.debit, l.credit FROM lines l JOIN up u ON u.account = l.account
  UNION ALL
  SELECT company, account, month, debit, credit FROM lines WHERE account NOT IN (SELECT name FROM gl_accounts)
)
SELECT company, account, month, CAST(SUM(debit) AS DECIMAL(38,6)) AS debit, CAST(SUM(credit) AS DECIMAL(38,6)) AS credit,
       CAST(SUM(debit) - SUM(credit) AS DECIMAL(38,6)) AS net
FROM counted GROUP BY company, account, month
