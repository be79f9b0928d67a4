-- Priority of semi-finished work orders from their components.
WITH l AS (
  SELECT l.parent, count(*) AS n,
         count(*) FILTER (WHERE i.item_group IS NULL OR i.item_group <> 'Semi-finished') AS other
  FROM work_order_lines l LEFT JOIN item_master i ON i.name = l.item_code GROUP BY l.parent
)
SELECT w.name AS work_order,
       CASE WHEN COALESCE(l.n, 0) > 1 OR COALESCE(l.other, 0) > 0 THEN 'priority' ELSE 'normal' END AS priority
FROM work_orders w LEFT JOIN l ON l.parent = w.name
WHERE w.production_item IN (SELECT name FROM item_master WHERE item_group = 'Semi-finished')
