-- Material cost and unit cost of submitted work orders from their consumption lines.
WITH c AS (
  SELECT work_order, SUM(qty * basic_rate) AS cost FROM stock_entry_lines
  WHERE docstatus = 1 AND stock_entry_type = 'Manufacture' AND t_warehouse IS NULL AND work_order IS NOT NULL
  GROUP BY work_order
)
SELECT w.name AS work_order, w.production_item, CAST(ROUND(c.cost, 2) AS DECIMAL(38,2)) AS material_cost,
       w.produced_qty,
       CASE WHEN w.produced_qty = 0 THEN NULL
            ELSE CAST(ROUND(CAST(ROUND(c.cost, 2) AS DECIMAL(20,2)) / w.produced_qty, 6) AS DECIMAL(38,6)) END AS unit_cost
FROM work_orders w JOIN c ON c.work_order = w.name WHERE w.docstatus = 1
