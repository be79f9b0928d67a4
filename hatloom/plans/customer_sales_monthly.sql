-- Monthly revenue and returns per company and customer, submitted sales invoices.
SELECT company, party, CAST(date_trunc('month', posting_date) AS DATE) AS month,
  CAST(SUM(CASE WHEN NOT is_return THEN base_grand_total ELSE 0 END) AS DECIMAL(38,6)) AS sales,
  CAST(SUM(CASE WHEN is_return THEN base_grand_total ELSE 0 END) AS DECIMAL(38,6)) AS returns,
  count(*) AS invoices
FROM invoices WHERE doctype = 'Sales Invoice' AND docstatus = 1
GROUP BY company, party, CAST(date_trunc('month', posting_date) AS DATE)
