-- Invoices with inconsistent exchange rates or party account currencies.
WITH c(company, home) AS (VALUES ('Harbourline Headwear Pty Ltd', 'AUD'), ('Harbourline Knitworks Co', 'CNY')),
d AS (
  SELECT i.doctype, i.name, i.conversion_rate AS rate, i.currency, i.party_account_currency, c.home, a.account_currency AS acc
  FROM invoices i LEFT JOIN c ON c.company = i.company LEFT JOIN gl_accounts a ON a.name = i.party_account
)
SELECT doctype, name, 'rate_missing' AS rule FROM d WHERE rate IS NULL OR rate = 0
UNION ALL SELECT doctype, name, 'rate_one_foreign' FROM d WHERE currency <> home AND rate = 1
UNION ALL SELECT doctype, name, 'rate_not_one_home' FROM d WHERE currency = home AND rate <> 1
UNION ALL SELECT doctype, name, 'third_currency' FROM d WHERE acc <> currency AND acc <> home
UNION ALL SELECT doctype, name, 'party_currency_mismatch' FROM d WHERE party_account_currency <> acc
