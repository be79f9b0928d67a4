WITH due AS (
  SELECT *, DATE '2026-06-30' - coalesce(due_date, posting_date) AS late FROM invoices
  WHERE docstatus = 1 AND posting_date <= DATE '2026-06-30' AND outstanding_amount <> 0
)
SELECT company, party_type, party, party_account_currency, sum(outstanding_amount) AS total,
  coalesce(sum(outstanding_amount) FILTER (late <= 0), 0) AS not_due,
  coalesce(sum(outstanding_amount) FILTER (late BETWEEN 1 AND 30), 0) AS days_1_30,
  coalesce(sum(outstanding_amount) FILTER (late BETWEEN 31 AND 60), 0) AS days_31_60,
  coalesce(sum(outstanding_amount) FILTER (late BETWEEN 61 AND 90), 0) AS days_61_90,
  coalesce(sum(outstanding_amount) FILTER (late > 90), 0) AS over_90
FROM due GROUP BY ALL
