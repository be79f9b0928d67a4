-- Leaf components per unit of every BOM, exploded through sub-assembly BOMs.
WITH RECURSIVE lines AS (
  SELECT bom, idx, item_code, bom_no, stock_uom, CAST(rate AS DOUBLE) AS rate,
         CASE WHEN quantity = 0 THEN NULL ELSE CAST(stock_qty AS DOUBLE) / CAST(quantity AS DOUBLE) END AS per_unit
  FROM bom_lines
), walk(root, idx, item_code, bom_no, stock_uom, rate, factor, path, depth) AS (
  SELECT bom, idx, item_code, bom_no, stock_uom, rate, per_unit, [bom], 0 FROM lines
  UNION ALL
  SELECT w.root, c.idx, c.item_code, c.bom_no, c.stock_uom, c.rate, w.factor * c.per_unit,
         list_append(w.path, c.bom), w.depth + 1
  FROM walk w JOIN lines c ON c.bom = w.bom_no
  WHERE w.bom_no IS NOT NULL AND NOT list_contains(w.path, w.bom_no) AND w.depth < 50
), agg AS (
  SELECT root AS bom, item_code, SUM(factor) AS qty, SUM(factor * rate) AS amount,
         min({'i': idx, 'u': stock_uom}).u AS stock_uom
  FROM walk WHERE bom_no IS NULL GROUP BY root, item_code
)
SELECT bom, item_code, COALESCE(qty, 0.0) AS qty,
       CASE WHEN COALESCE(qty, 0.0) = 0 THEN 0.0 ELSE amount / qty END AS rate, stock_uom
FROM agg
