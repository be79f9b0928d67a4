-- Round-off lines for submitted invoices whose base net total differs from the converted net total.
WITH d AS (
  SELECT name, doctype, company,
         base_net_total - ROUND(CAST(net_total AS DECIMAL(20,6)) * CAST(conversion_rate AS DECIMAL(17,9)), 2) AS diff
  FROM invoices WHERE docstatus = 1
), c(company, abbr) AS (VALUES ('Harbourline Headwear Pty Ltd', 'HHW'), ('Harbourline Knitworks Co', 'HKW'))
SELECT d.name AS invoice, 'Round Off - ' || c.abbr AS account,
  CASE WHEN d.doctype = 'Purchase Invoice' THEN CAST(0 AS DECIMAL(24,2)) ELSE CAST(d.diff AS DECIMAL(24,2)) END AS debit,
  CASE WHEN d.doctype = 'Purchase Invoice' THEN CAST(d.diff AS DECIMAL(24,2)) ELSE CAST(0 AS DECIMAL(24,2)) END AS credit
FROM d LEFT JOIN c ON c.company = d.company WHERE d.diff <> 0
