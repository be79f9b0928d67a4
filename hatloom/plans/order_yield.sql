-- Produced against ordered quantity per finished item and planned month of submitted orders.
SELECT production_item, CAST(date_trunc('month', planned_start_date) AS DATE) AS month, count(*) AS orders,
  CAST(SUM(qty) AS DECIMAL(38,6)) AS ordered, CAST(SUM(produced_qty) AS DECIMAL(38,6)) AS produced,
  CASE WHEN SUM(qty) = 0 THEN NULL ELSE CAST(ROUND(SUM(produced_qty) / SUM(qty), 4) AS DECIMAL(10,4)) END AS yield
FROM work_orders WHERE docstatus = 1
GROUP BY production_item, CAST(date_trunc('month', planned_start_date) AS DATE)
