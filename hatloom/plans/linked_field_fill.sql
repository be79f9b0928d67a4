-- Invoice lines with the item image, the invoice's date, terms and company, the
-- company abbreviation and the tax rate of the line's account.
WITH c(company, abbr) AS (VALUES ('Harbourline Headwear Pty Ltd', 'HHW'), ('Harbourline Knitworks Co', 'HKW'))
SELECT l.*, it.image, i.posting_date, i.payment_terms_template, i.company, c.abbr AS company_abbr,
  a.tax_rate AS account_tax_rate
FROM invoice_lines l
LEFT JOIN item_master it ON it.name = l.item_code
LEFT JOIN invoices i ON i.name = l.parent
LEFT JOIN c ON c.company = i.company
LEFT JOIN gl_accounts a ON a.name = l.income_account
