-- BOM variance per finished-goods order and item, orders.
WITH RECURSIVE orders AS (
  SELECT w.name, w.production_item, w.bom_no, CAST(w.qty AS DOUBLE) AS order_qty
  FROM work_orders w JOIN item_master i ON i.name = w.production_item
  WHERE w.docstatus = 1 AND w.status IN ('In Process', 'Completed') AND w.produced_qty > 0
    AND CAST(w.actual_start_date AS DATE) BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
    AND i.item_group IN ('CAP', 'Trucker Cap', 'Stubby Cooler', 'Bucket Hat')
), boms AS (SELECT DISTINCT bom_no AS bom FROM orders),
lines AS (
  SELECT bom, idx, item_code, bom_no, CAST(rate AS DOUBLE) AS rate,
         CASE WHEN quantity = 0 THEN NULL ELSE CAST(stock_qty AS DOUBLE) / CAST(quantity AS DOUBLE) END AS per_unit
  FROM bom_lines
), walk(root, item_code, bom_no, rate, factor, path, depth) AS (
  SELECT bom, item_code, bom_no, rate, per_unit, [bom], 0 FROM lines WHERE bom IN (SELECT bom FROM boms)
  UNION ALL
  SELECT w.root, c.item_code, c.bom_no, c.rate, w.factor * c.per_unit, list_append(w.path, c.bom), w.depth + 1
  FROM walk w JOIN lines c ON c.bom = w.bom_no
  WHERE w.bom_no IS NOT NULL AND NOT list_contains(w.path, w.bom_no) AND w.depth < 50
), req AS (
  SELECT root AS bom, item_code, COALESCE(SUM(factor), 0.0) AS unit_qty,
         CASE WHEN COALESCE(SUM(factor), 0.0) = 0 THEN 0.0 ELSE SUM(factor * rate) / SUM(factor) END AS req_rate
  FROM walk WHERE bom_no IS NULL GROUP BY root, item_code
), edges AS (SELECT DISTINCT bom AS src, bom_no AS dst FROM bom_lines WHERE bom_no IS NOT NULL),
reach(root_bom, bom) AS (
  SELECT bom, bom FROM boms
  UNION
  SELECT r.root_bom, e.dst FROM reach r JOIN edges e ON e.src = r.bom
), consl AS (
  SELECT w.bom_no, l.item_code, l.qty, l.basic_rate
  FROM stock_entry_lines l JOIN work_orders w ON w.name = l.work_order
  WHERE l.docstatus = 1 AND l.stock_entry_type = 'Manufacture' AND l.t_warehouse IS NULL AND w.docstatus = 1
    AND l.item_code NOT IN (SELECT name FROM item_master WHERE item_group = 'Semi-finished')
), cons AS (
  SELECT r.root_bom AS bom, c.item_code, CAST(SUM(c.qty) AS DOUBLE) AS actual,
         SUM(CAST(c.qty AS DOUBLE) * CAST(c.basic_rate AS DOUBLE)) AS amount
  FROM reach r JOIN consl c ON c.bom_no = r.bom GROUP BY r.root_bom, c.item_code
), per_bom AS (
  SELECT COALESCE(q.bom, c.bom) AS bom, COALESCE(q.item_code, c.item_code) AS item_code,
         q.unit_qty, q.req_rate, q.bom IS NOT NULL AS in_bom, c.actual, c.amount
  FROM req q FULL OUTER JOIN cons c ON q.bom = c.bom AND q.item_code = c.item_code
), rows AS (
  SELECT o.name AS work_order, o.production_item, o.bom_no, p.item_code,
         CASE WHEN p.in_bom THEN p.unit_qty * o.order_qty ELSE 0.0 END AS bom_qty,
         COALESCE(p.actual, 0.0) AS actual_qty,
         CASE WHEN p.in_bom THEN p.req_rate WHEN COALESCE(p.actual, 0.0) = 0 THEN 0.0 ELSE p.amount / p.actual END AS rate,
         p.in_bom
  FROM orders o JOIN per_bom p ON p.bom = o.bom_no
)
SELECT work_order, production_item, bom_no, item_code, bom_qty, actual_qty, actual_qty - bom_qty AS variance,
       bom_qty * rate AS bom_amount, actual_qty * rate AS actual_amount,
       CASE WHEN in_bom THEN NULL ELSE 'Not in BOM' END AS remark
FROM rows
