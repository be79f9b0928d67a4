-- Invoice lines with missing fields filled from the item and company defaults.
WITH c(company, income, expense, cc) AS (
  VALUES ('Harbourline Headwear Pty Ltd', 'Sales - HHW', 'Cost of Goods Sold - HHW', 'Main - HHW'),
         ('Harbourline Knitworks Co', 'Sales - HKW', 'Cost of Goods Sold - HKW', 'Main - HKW')
),
x AS (
  SELECT l.*, h.doctype, it.item_name AS i_name, it.stock_uom AS i_uom, it.item_group AS i_group,
    c.income, c.expense, c.cc
  FROM invoice_lines l
  LEFT JOIN invoices h ON h.name = l.parent
  LEFT JOIN item_master it ON it.name = l.item_code
  LEFT JOIN c ON c.company = h.company
),
y AS (
  SELECT *,
    CASE WHEN item_code IS NOT NULL THEN coalesce(uom, i_uom) ELSE uom END AS uom2,
    CASE WHEN item_code IS NOT NULL THEN i_uom ELSE uom END AS stock_uom
  FROM x
)
SELECT name, parent, idx, item_code,
  CASE WHEN item_code IS NOT NULL THEN coalesce(item_name, i_name) ELSE item_name END AS item_name,
  uom2 AS uom, qty, price_list_rate, discount_amount, rate, amount, net_amount, sales_order,
  coalesce(income_account, CASE WHEN doctype = 'Purchase Invoice' THEN expense ELSE income END) AS income_account,
  coalesce(cost_center, cc) AS cost_center, stock_uom,
  CAST(CASE WHEN uom2 = stock_uom THEN 1 WHEN item_code IS NOT NULL THEN NULL ELSE 1 END AS DECIMAL(18,9)) AS conversion_factor,
  i_group AS item_group
FROM y
