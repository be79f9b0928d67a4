-- Paired duplicate finished-goods orders.
WITH o AS (
  SELECT w.* FROM work_orders w JOIN item_master i ON i.name = w.production_item
  WHERE w.docstatus = 1 AND w.status IN ('In Process', 'Completed')
    AND CAST(w.actual_start_date AS DATE) BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
    AND i.item_group IN ('CAP', 'Trucker Cap', 'Stubby Cooler', 'Bucket Hat')
), p AS (
  SELECT production_item, count(DISTINCT bom_no) AS nb, min(name) AS first
  FROM o GROUP BY production_item HAVING count(*) = 2
)
SELECT o.name AS work_order, o.production_item, o.bom_no
FROM o JOIN p USING (production_item) WHERE p.nb > 1 OR o.name = p.first
