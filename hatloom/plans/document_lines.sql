-- Lines of all work orders.
SELECT w.name AS wo_name, w.production_item AS wo_production_item, w.status AS wo_status,
       w.docstatus AS wo_docstatus, w.planned_start_date AS wo_planned_start_date,
       l.name, l.parent, l.idx, l.item_code, l.required_qty, l.consumed_qty
FROM work_orders w JOIN work_order_lines l ON l.parent = w.name
