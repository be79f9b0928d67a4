-- Exchange rates of every invoice: 1 in company currency; purchase invoices take
-- the latest dated buying rate on or before their date (dated rates: the rate of
-- the latest-created submitted invoice per currency, purpose and day); others
-- keep a given rate, else take the dated rate.
WITH c(company, home) AS (VALUES ('Harbourline Headwear Pty Ltd', 'AUD'), ('Harbourline Knitworks Co', 'CNY')),
rates AS (
  SELECT i.currency AS from_currency, c.home AS to_currency,
    CASE WHEN i.doctype = 'Purchase Invoice' THEN 'buying' ELSE 'selling' END AS purpose,
    i.posting_date AS date, arg_max(i.conversion_rate, (i.creation, i.name)) AS rate
  FROM invoices i JOIN c ON c.company = i.company
  WHERE i.docstatus = 1 AND coalesce(i.conversion_rate, 0) <> 0 AND i.currency <> c.home
  GROUP BY ALL
),
d AS (
  SELECT i.doctype, i.name, i.currency, i.posting_date, i.conversion_rate AS given,
    coalesce(coalesce(i.currency, c.home) = c.home, false) AS domestic,
    CASE WHEN i.doctype = 'Purchase Invoice' THEN 'buying' ELSE 'selling' END AS purpose, c.home
  FROM invoices i LEFT JOIN c ON c.company = i.company
),
e AS (SELECT *, NOT domestic AND (doctype = 'Purchase Invoice' OR coalesce(given, 0) = 0) AS needs_dated FROM d),
dated AS (
  SELECT e.doctype, e.name, e.currency, arg_max(r.rate, r.date) AS rate, 'dated' AS source
  FROM e LEFT JOIN rates r ON r.from_currency = e.currency AND r.to_currency = e.home AND r.purpose = e.purpose
    AND r.date <= e.posting_date
  WHERE e.needs_dated GROUP BY e.doctype, e.name, e.currency
),
x AS (
  SELECT * FROM dated
  UNION ALL
  SELECT doctype, name, currency, CASE WHEN domestic THEN 1 ELSE given END,
    CASE WHEN domestic THEN 'company currency' ELSE 'given' END
  FROM e WHERE NOT needs_dated
)
SELECT doctype, name, currency, CAST(rate AS DECIMAL(18,9)) AS conversion_rate,
  CAST(rate AS DECIMAL(18,9)) AS plc_conversion_rate, source
FROM x
