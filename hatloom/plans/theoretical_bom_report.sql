-- Standard one-level components of finished-goods orders.
WITH o AS (
  SELECT w.* FROM work_orders w JOIN item_master i ON i.name = w.production_item
  WHERE w.docstatus = 1 AND w.status IN ('In Process', 'Completed')
    AND CAST(w.actual_start_date AS DATE) BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
    AND i.item_group IN ('CAP', 'Trucker Cap', 'Stubby Cooler', 'Bucket Hat')
), p AS (
  SELECT production_item, count(DISTINCT bom_no) AS nb, min(name) AS first
  FROM o GROUP BY production_item HAVING count(*) = 2
), hidden AS (SELECT o.name FROM o JOIN p USING (production_item) WHERE p.nb > 1 OR o.name = p.first),
kept AS (SELECT name AS work_order, production_item, bom_no FROM o WHERE name NOT IN (SELECT name FROM hidden)),
comp AS (
  SELECT k.*, b.item_code, b.stock_qty, i.item_group
  FROM kept k JOIN bom_lines b ON b.bom = k.bom_no LEFT JOIN item_master i ON i.name = b.item_code
), defb AS (
  SELECT item, min(bom) AS sub_bom FROM bom_lines WHERE is_active AND is_default AND docstatus = 1 GROUP BY item
)
SELECT work_order, production_item, bom_no, item_code, CAST(stock_qty AS DECIMAL(38,6)) AS qty,
       CAST(NULL AS VARCHAR) AS remark
FROM comp WHERE item_group IS NULL OR item_group <> 'Semi-finished'
UNION ALL
SELECT c.work_order, c.production_item, c.bom_no, ch.item_code, CAST(ch.stock_qty * c.stock_qty AS DECIMAL(38,6)),
       d.sub_bom
FROM comp c JOIN defb d ON d.item = c.item_code JOIN bom_lines ch ON ch.bom = d.sub_bom
WHERE c.item_group = 'Semi-finished'
