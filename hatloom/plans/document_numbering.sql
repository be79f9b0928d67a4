-- Work orders and invoices numbered within their series prefix: names already of
-- the form prefix + digits keep their number; the others follow the highest one
-- in (date, creation, name) order.
WITH c(company, abbr) AS (VALUES ('Harbourline Headwear Pty Ltd', 'HHW'), ('Harbourline Knitworks Co', 'HKW')),
d AS (
  SELECT 'Work Order' AS doctype, name, company, CAST(planned_start_date AS DATE) AS period_date, creation FROM work_orders
  UNION ALL SELECT doctype, name, company, posting_date, creation FROM invoices
),
s AS (
  SELECT d.*,
    CASE d.doctype WHEN 'Work Order' THEN '.{custom_abbr}.-WO-.{custom_id_year}.-.{custom_id_month}.-.####'
                   WHEN 'Sales Invoice' THEN 'ACC-SINV-.' || strftime(period_date, '%Y') || '.-'
                   WHEN 'Purchase Invoice' THEN 'ACC-PINV-.' || strftime(period_date, '%Y') || '.-' END AS naming_series,
    CASE d.doctype WHEN 'Work Order' THEN c.abbr || '-WO-' || strftime(period_date, '%y') || '-' || strftime(period_date, '%m') || '-'
                   WHEN 'Sales Invoice' THEN 'ACC-SINV-' || strftime(period_date, '%Y') || '-'
                   WHEN 'Purchase Invoice' THEN 'ACC-PINV-' || strftime(period_date, '%Y') || '-' END AS prefix,
    CASE WHEN d.doctype = 'Work Order' THEN 4 ELSE 5 END AS digits
  FROM d LEFT JOIN c ON c.company = d.company
),
h AS (
  SELECT *, CASE WHEN starts_with(name, prefix) AND regexp_full_match(substr(name, length(prefix) + 1), '[0-9]{1,18}')
                 THEN CAST(substr(name, length(prefix) + 1) AS BIGINT) END AS held
  FROM s WHERE prefix IS NOT NULL
),
last AS (SELECT prefix, max(held) AS last FROM h GROUP BY prefix),
n AS (
  SELECT h.*, CASE WHEN held IS NOT NULL THEN held
    ELSE coalesce(l.last, 0) + row_number() OVER (PARTITION BY h.prefix, held IS NULL ORDER BY period_date, creation, name) END AS number
  FROM h JOIN last l ON l.prefix = h.prefix
)
SELECT doctype, name, naming_series, prefix, number,
  CASE WHEN held IS NOT NULL THEN name
       ELSE prefix || CASE WHEN length(CAST(number AS VARCHAR)) >= digits THEN CAST(number AS VARCHAR)
                           ELSE lpad(CAST(number AS VARCHAR), digits, '0') END END AS new_name,
  held IS NULL AS renamed
FROM n
