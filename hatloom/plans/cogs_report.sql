-- Cost of goods per sold item of Harbourline Headwear Pty Ltd.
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
), pools AS (
  SELECT c.category, CAST(COALESCE(SUM(l.debit), 0) AS DOUBLE) AS pool
  FROM cats c LEFT JOIN walk w ON w.category = c.category LEFT JOIN lines l ON l.account = w.account
  GROUP BY c.category
), p AS (
  SELECT
    MAX(CASE WHEN category = 'direct_material' THEN pool END) AS direct_material,
    MAX(CASE WHEN category = 'labour_cost' THEN pool END) AS labour_cost,
    MAX(CASE WHEN category = 'machinery_depreciation' THEN pool END) AS machinery_depreciation,
    MAX(CASE WHEN category = 'factory_rental_cost' THEN pool END) AS factory_rental_cost,
    MAX(CASE WHEN category = 'production_tool_cost' THEN pool END) AS production_tool_cost,
    MAX(CASE WHEN category = 'custom_and_shipping' THEN pool END) AS custom_and_shipping,
    MAX(CASE WHEN category = 'material_cost' THEN pool END) AS material_cost,
    MAX(CASE WHEN category = 'factory_staff_cost' THEN pool END) AS factory_staff_cost,
    MAX(CASE WHEN category = 'other_costs' THEN pool END) AS other_costs
  FROM pools
), sales AS (
  SELECT l.item_code, SUM(l.qty) AS qty
  FROM invoice_lines l JOIN invoices i ON l.parent = i.name
  WHERE i.doctype = 'Sales Invoice' AND i.company = 'Harbourline Headwear Pty Ltd'
    AND i.posting_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
  GROUP BY l.item_code
), t AS (
  SELECT CASE WHEN COALESCE(SUM(CAST(qty AS DOUBLE)), 0) = 0 THEN 1.0 ELSE SUM(CAST(qty AS DOUBLE)) END AS all_qty FROM sales
), items AS (
  SELECT s.item_code, s.qty,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.direct_material AS direct_material,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.labour_cost AS labour_cost,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.machinery_depreciation AS machinery_depreciation,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.factory_rental_cost AS factory_rental_cost,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.production_tool_cost AS production_tool_cost,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.custom_and_shipping AS custom_and_shipping,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.material_cost AS material_cost,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.factory_staff_cost AS factory_staff_cost,
    CAST(s.qty AS DOUBLE) / t.all_qty * p.other_costs AS other_costs
  FROM sales s, t, p
), items2 AS (
  SELECT *, direct_material + labour_cost + machinery_depreciation + factory_rental_cost
     + production_tool_cost + custom_and_shipping + material_cost + factory_staff_cost + other_costs AS total
  FROM items
)
SELECT item_code, direct_material, labour_cost, machinery_depreciation, factory_rental_cost,
  production_tool_cost, custom_and_shipping, material_cost, factory_staff_cost, other_costs, total,
  CAST(qty AS DECIMAL(38,6)) AS total_qty,
  CASE WHEN qty = 0 THEN 0.0 ELSE total / CAST(qty AS DOUBLE) END AS cost_of_goods
FROM items2
UNION ALL
SELECT 'Total', COALESCE(SUM(direct_material), 0), COALESCE(SUM(labour_cost), 0),
  COALESCE(SUM(machinery_depreciation), 0), COALESCE(SUM(factory_rental_cost), 0),
  COALESCE(SUM(production_tool_cost), 0), COALESCE(SUM(custom_and_shipping), 0),
  COALESCE(SUM(material_cost), 0), COALESCE(SUM(factory_staff_cost), 0), COALESCE(SUM(other_costs), 0),
  COALESCE(SUM(total), 0), CAST(COALESCE(SUM(qty), 0) AS DECIMAL(38,6)),
  CASE WHEN COALESCE(SUM(qty), 0) = 0 THEN 0.0 ELSE COALESCE(SUM(total), 0) / CAST(SUM(qty) AS DOUBLE) END
FROM items2
