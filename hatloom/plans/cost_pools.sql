-- Nine cost pools of Harbourline Headwear Pty Ltd.
WITH RECURSIVE cats(category, label) AS (
  VALUES ('direct_material', 'Raw Material Costs'), ('labour_cost', 'Direct Labour'),
         ('machinery_depreciation', 'Machinery Depreciation'), ('factory_rental_cost', 'Factory Rent'),
         ('production_tool_cost', 'Production Tools'), ('custom_and_shipping', 'Freight and Customs'),
         ('material_cost', 'Indirect Materials'), ('factory_staff_cost', 'Factory Staff'),
         ('other_costs', 'Other Factory Costs')
), walk(category, account) AS (
  SELECT category, label || ' - HHW' FROM cats
  UNION
  SELECT w.category, a.name FROM walk w JOIN gl_accounts a ON a.parent_account = w.account
), lines AS (
  SELECT account, debit_in_account_currency AS debit FROM gl_lines
  WHERE company = 'Harbourline Headwear Pty Ltd'
    AND posting_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
)
SELECT c.category, CAST(COALESCE(SUM(l.debit), 0) AS DECIMAL(38,6)) AS pool
FROM cats c LEFT JOIN walk w ON w.category = c.category LEFT JOIN lines l ON l.account = w.account
GROUP BY c.category
