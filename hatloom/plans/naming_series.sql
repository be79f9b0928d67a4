-- Series of work orders (unchanged template) and invoices (YYYY replaced by the
-- posting year), with the two-digit year and month of the document date.
WITH d AS (
  SELECT 'Work Order' AS doctype, name, CAST(planned_start_date AS DATE) AS period_date FROM work_orders
  UNION ALL SELECT doctype, name, posting_date FROM invoices
)
SELECT doctype, name,
  CASE doctype WHEN 'Work Order' THEN '.{custom_abbr}.-WO-.{custom_id_year}.-.{custom_id_month}.-.####'
               WHEN 'Sales Invoice' THEN 'ACC-SINV-.' || strftime(period_date, '%Y') || '.-'
               WHEN 'Purchase Invoice' THEN 'ACC-PINV-.' || strftime(period_date, '%Y') || '.-' END AS naming_series,
  strftime(period_date, '%y') AS custom_id_year, strftime(period_date, '%m') AS custom_id_month
FROM d
