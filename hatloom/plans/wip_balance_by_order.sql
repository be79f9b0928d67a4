-- Quantity still in Work In Progress - HHW per work order and item.
SELECT work_order, item_code,
  CAST(SUM(CASE WHEN t_warehouse = 'Work In Progress - HHW' THEN qty ELSE 0 END) AS DECIMAL(38,6)) AS transferred,
  CAST(SUM(CASE WHEN s_warehouse = 'Work In Progress - HHW' THEN qty ELSE 0 END) AS DECIMAL(38,6)) AS consumed,
  CAST(SUM(CASE WHEN t_warehouse = 'Work In Progress - HHW' THEN qty ELSE 0 END)
     - SUM(CASE WHEN s_warehouse = 'Work In Progress - HHW' THEN qty ELSE 0 END) AS DECIMAL(38,6)) AS wip
FROM stock_entry_lines
WHERE docstatus = 1 AND work_order IS NOT NULL
  AND (t_warehouse = 'Work In Progress - HHW' OR s_warehouse = 'Work In Progress - HHW')
GROUP BY work_order, item_code
