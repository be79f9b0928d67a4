-- Work orders plus a grand-total row.
SELECT name, production_item, CAST(qty AS DECIMAL(38,6)) AS qty, CAST(produced_qty AS DECIMAL(38,6)) AS produced_qty
FROM work_orders
UNION ALL
SELECT NULL, 'Total', CAST(COALESCE(SUM(qty), 0) AS DECIMAL(38,6)), CAST(COALESCE(SUM(produced_qty), 0) AS DECIMAL(38,6))
FROM work_orders
