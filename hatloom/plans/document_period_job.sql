-- Two-digit year and month of work orders (planned start) and invoices (posting date).
WITH d AS (
  SELECT 'Work Order' AS doctype, name, CAST(planned_start_date AS DATE) AS period_date FROM work_orders
  UNION ALL SELECT doctype, name, posting_date FROM invoices
)
SELECT doctype, name, period_date, lpad(CAST(year(period_date) % 100 AS VARCHAR), 2, '0') AS custom_id_year,
       lpad(CAST(month(period_date) AS VARCHAR), 2, '0') AS custom_id_month
FROM d
