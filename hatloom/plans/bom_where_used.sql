-- Components of each finished good's default BOM tree, per finished unit.
WITH RECURSIVE roots AS (
  SELECT DISTINCT b.bom, b.item FROM bom_lines b JOIN item_master i ON i.name = b.item
  WHERE b.is_active AND b.is_default AND b.docstatus = 1
    AND i.item_group IN ('CAP', 'Trucker Cap', 'Stubby Cooler', 'Bucket Hat')
), lines AS (
  SELECT bom, idx, item_code, bom_no,
         CASE WHEN quantity = 0 THEN NULL ELSE CAST(stock_qty AS DOUBLE) / CAST(quantity AS DOUBLE) END AS per_unit
  FROM bom_lines
), walk(root, item_code, bom_no, factor, path, depth) AS (
  SELECT l.bom, l.item_code, l.bom_no, l.per_unit, [l.bom], 0 FROM lines l WHERE l.bom IN (SELECT bom FROM roots)
  UNION ALL
  SELECT w.root, c.item_code, c.bom_no, w.factor * c.per_unit, list_append(w.path, c.bom), w.depth + 1
  FROM walk w JOIN lines c ON c.bom = w.bom_no
  WHERE w.bom_no IS NOT NULL AND NOT list_contains(w.path, w.bom_no) AND w.depth < 50
)
SELECT w.item_code, r.item AS finished_item, w.root AS root_bom, COALESCE(SUM(w.factor), 0.0) AS qty
FROM walk w JOIN roots r ON r.bom = w.root WHERE w.bom_no IS NULL
GROUP BY w.item_code, r.item, w.root
