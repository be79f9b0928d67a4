-- Consumption of submitted orders on any BOM of each default BOM's tree, all dates.
WITH RECURSIVE roots AS (SELECT DISTINCT bom FROM bom_lines WHERE is_active AND is_default AND docstatus = 1),
edges AS (SELECT DISTINCT bom AS src, bom_no AS dst FROM bom_lines WHERE bom_no IS NOT NULL),
reach(root_bom, bom) AS (
  SELECT bom, bom FROM roots
  UNION
  SELECT r.root_bom, e.dst FROM reach r JOIN edges e ON e.src = r.bom
), cons AS (
  SELECT w.bom_no, l.item_code, l.qty
  FROM stock_entry_lines l JOIN work_orders w ON w.name = l.work_order
  WHERE l.docstatus = 1 AND l.stock_entry_type = 'Manufacture' AND l.t_warehouse IS NULL AND w.docstatus = 1
    AND l.item_code NOT IN (SELECT name FROM item_master WHERE item_group = 'Semi-finished')
)
SELECT r.root_bom, c.item_code, CAST(SUM(c.qty) AS DECIMAL(38,6)) AS consumed
FROM reach r JOIN cons c ON c.bom_no = r.bom
GROUP BY r.root_bom, c.item_code
