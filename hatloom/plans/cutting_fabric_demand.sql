-- Fabric lines of Not Started orders.
SELECT w.name AS work_order, w.production_item, w.planned_start_date, w.qty AS order_qty, l.item_code, l.required_qty
FROM work_orders w JOIN work_order_lines l ON l.parent = w.name
WHERE w.status = 'Not Started'
  AND CAST(w.planned_start_date AS DATE) BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
  AND l.item_code IN (SELECT name FROM item_master WHERE item_group = 'Fabric')
