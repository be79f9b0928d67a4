-- Cost categories of both companies expanded down parent_account links.
WITH RECURSIVE cats(category, label) AS (
  VALUES ('direct_material', 'Raw Material Costs'), ('labour_cost', 'Direct Labour'),
         ('machinery_depreciation', 'Machinery Depreciation'), ('factory_rental_cost', 'Factory Rent'),
         ('production_tool_cost', 'Production Tools'), ('custom_and_shipping', 'Freight and Customs'),
         ('material_cost', 'Indirect Materials'), ('factory_staff_cost', 'Factory Staff'),
         ('other_costs', 'Other Factory Costs')
), abbrs(abbr) AS (VALUES ('HHW'), ('HKW')),
walk(category, account) AS (
  SELECT category, label || ' - ' || abbr FROM cats, abbrs
  UNION
  SELECT w.category, a.name FROM walk w JOIN gl_accounts a ON a.parent_account = w.account
)
SELECT category, account FROM walk
